"""Encodes conversations as token ids and loss masks, and decodes them back into turns.

Each text is encoded separately and the markers are inserted as reserved ids, so no token crosses a
turn boundary and no text can inject a marker. Marker strings within texts are also escaped, which
keeps the rendered text as unambiguous as the ids.

    <<SYS>>system text<</SYS>>[INST]user text[/INST]<s>assistant text</s>[ROLE]tool[TEXT]...[/ROLE]
"""

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, coalesce, col, length, lit
from pyspark.sql.pandas.types import from_arrow_schema

from sanimart.llm.batches import rechunk_batches, lengths_to_offsets
from sanimart.llm.bpe import BytePairCodec
from sanimart.llm.corpus import broadcast_model

ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Turns with any other role include the role name explicitly.
NAME_MARKER = "[ROLE]"
TEXT_MARKER = "[TEXT]"
END_MARKER = "[/ROLE]"
# Markers are assigned ids in this order, starting after the last vocabulary id.
MARKERS = [*sum(ROLE_MARKERS.values(), ()), NAME_MARKER, TEXT_MARKER, END_MARKER]
LOSS_ROLE = "assistant"
PARTS_PER_BATCH = 128

_ESCAPE_PATTERN = re.compile(rf"\\|(?={'|'.join(map(re.escape, MARKERS))}).")
_PART_KEY_FIELDS = [
    ("conv_id", pa.int64()),
    ("part", pa.int64()),
    ("subpart", pa.int32()),
]


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of every marker string."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


class ChatTemplate:
    """Converts (role, text) pairs to token ids and a loss mask, and back.

    The mask covers the assistant's text. With `learn_to_stop`, it also covers the closing marker.
    """

    def __init__(self, codec: BytePairCodec, learn_to_stop: bool = False):
        self._codec = codec
        self._learn_to_stop = learn_to_stop
        self.reserved = {
            marker: codec.size + index for index, marker in enumerate(MARKERS)
        }

    def assemble(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        segments, loss_indices = [], []
        for role, text in turns:
            if role not in ROLE_MARKERS:
                segments += [
                    [self.reserved[NAME_MARKER]],
                    self._codec.encode(escape(role)),
                ]
            opening, closing = ROLE_MARKERS.get(role, (TEXT_MARKER, END_MARKER))
            if role == LOSS_ROLE:
                loss_indices.append(len(segments) + 1)
            content = self._codec.encode(escape(text))
            segments += [[self.reserved[opening]], content, [self.reserved[closing]]]

        offsets = lengths_to_offsets(list(map(len, segments)))
        loss_indices = np.array(loss_indices, int)
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[loss_indices]] += 1
        mask_deltas[offsets[loss_indices + 1 + self._learn_to_stop]] -= 1
        return (
            np.concatenate(segments).astype(np.int32),
            np.cumsum(mask_deltas[:-1]) > 0,
        )

    def _segments(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Yield each marker with the still-escaped text that follows it."""
        for segment in np.split(ids, np.flatnonzero(ids >= self._codec.size))[1:]:
            yield MARKERS[segment[0] - self._codec.size], self._codec.decode(
                segment[1:]
            ).decode()

    def render(self, ids: np.ndarray) -> str:
        return "".join(marker + text for marker, text in self._segments(ids))

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        role_by_marker = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
        turns = []
        for marker, text in self._segments(ids):
            if marker == NAME_MARKER:
                role_by_marker[TEXT_MARKER] = unescape(text)
            elif marker in role_by_marker:
                turns.append((role_by_marker[marker], unescape(text)))
        return turns

    def learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        return unescape(
            self._codec.decode(ids[mask & (ids < self._codec.size)]).decode()
        )


def format_conversations(
    conversations: DataFrame, template: ChatTemplate, part_turns: int = 256
) -> DataFrame:
    """Return the `input_ids`, `loss_mask` and rendered `text` of each conversation.

    A conversation produces one row unless it is very long. In that case, each range of `part_turns`
    turn numbers forms a `part` that is formatted independently, and a part with more than
    `part_turns` rows overflows into additional `subpart`s. Concatenating by part and subpart
    restores the conversation, so no task has to hold all of it in memory.

    Rows are ordered by `turn`, role and text, with null turns last. A null role or text is treated
    as empty, and each duplicate row counts as a separate turn.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    template_bc = broadcast_model(conversations, template)
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    turns_df = conversations.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long").alias("conv_id"),
        call_function("div", turn, lit(part_turns)).alias("part"),
        turn.alias("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    token_fields = [
        ("input_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
    ]
    schema = pa.schema([*_PART_KEY_FIELDS, *token_fields, ("text", pa.string())])

    def format_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        turns = (row for chunk in rechunk_batches(batches) for row in chunk.to_pylist())
        for key, part_rows in groupby(turns, lambda row: (row["conv_id"], row["part"])):
            for subpart, subpart_rows in enumerate(batched(part_rows, part_turns)):
                ids, mask = template_bc.value.assemble(
                    [(row["role"], row["text"]) for row in subpart_rows]
                )
                yield *key, subpart, ids, mask, template_bc.value.render(ids)

    sorted_df = turns_df.repartition("conv_id", "part").sortWithinPartitions(
        turns_df.columns
    )
    return _map_batches(sorted_df, format_parts, schema)


def decode_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each part's `turns` of (`role`, `text`) and `loss_text` from only its ids and mask.

    `formatted_chars` is the length of the rendered text.
    """
    template_bc = broadcast_model(formatted_df, template)
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    decoded_fields = [("turns", turns_type), ("loss_text", pa.string())]
    schema = pa.schema(
        [*_PART_KEY_FIELDS, ("formatted_chars", pa.int32()), *decoded_fields]
    )

    def decode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for *passthrough, ids, mask in zip(*batch.columns):
                ids = ids.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                yield *passthrough, template_bc.value.turns(
                    ids
                ), template_bc.value.learned_text(ids, mask)

    passthrough_cols = ["conv_id", "part", "subpart", length("text")]
    return _map_batches(
        formatted_df.select(*passthrough_cols, "input_ids", "loss_mask"),
        decode_parts,
        schema,
    )


def compute_conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests for validation against the source.

    `parts_df` is the output of `decode_conversations`. `turns_sha256` covers the role, a newline,
    the text and a newline for every turn, and `loss_sha256` covers the text under the loss mask.
    Hashing is sequential, so all parts of a conversation are streamed through a single task.
    """
    count_fields = [
        (name, pa.int64()) for name in ("n_turns", "loss_chars", "formatted_chars")
    ]
    hash_fields = [(name, pa.string()) for name in ("turns_sha256", "loss_sha256")]
    schema = pa.schema(
        [
            _PART_KEY_FIELDS[0],
            count_fields[0],
            hash_fields[0],
            count_fields[1],
            hash_fields[1],
            count_fields[2],
        ]
    )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, conv_parts in groupby(rows, lambda row: row["conv_id"]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = np.zeros(3, np.int64)
            for part in conv_parts:
                turns_hash.update(
                    "".join(map("{role}\n{text}\n".format_map, part["turns"])).encode()
                )
                loss_hash.update(part["loss_text"].encode())
                counts += (
                    len(part["turns"]),
                    len(part["loss_text"]),
                    part["formatted_chars"],
                )
            yield conv_id, counts[0], turns_hash.hexdigest(), counts[
                1
            ], loss_hash.hexdigest(), counts[2]

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "subpart"
    )
    return _map_batches(sorted_df, compute_digests, schema)


def _map_batches(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema: pa.Schema
):
    """Apply `func` to each partition's batches and return the tuples it yields as a DataFrame."""

    def to_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(batches), PARTS_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows), schema.types)), schema=schema
            )

    return df.mapInArrow(to_record_batches, from_arrow_schema(schema))
