"""Test that chat formatting round-trips losslessly. All conversations are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sanimart.llm.bpe import BytePairCodec
from sanimart.llm.chat import (
    MARKERS,
    ChatTemplate,
    compute_conversation_digests,
    escape,
    format_conversations,
    decode_conversations,
    unescape,
)
from sanimart.llm.corpus import resolve_tokenizer_path
from sanimart.llm.jobs import BPE_RANKS_FILE
from tests.llm.corpora import EDGE_CASE_TEXTS, records, read_rows
from tests.support import create_df, collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(resolve_tokenizer_path(BPE_RANKS_FILE))


def reference_digests(rows):
    turns = sorted(
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    )
    for conv_id, conv_turns in groupby(turns, lambda turn: turn[0]):
        conv_turns = [turn[-2:] for turn in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        transcript_hash, assistant_hash = (
            hashlib.sha256(s.encode()).hexdigest() for s in (transcript, assistant_text)
        )
        yield conv_id, len(conv_turns), transcript_hash, len(
            assistant_text
        ), assistant_hash


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*MARKERS, "\\", "<", "[", "/", "s>", "\n", "é"])).map(
        "".join
    )
)
def test_escape_leaves_no_markers_and_is_reversible(text):
    assert not any(marker in escape(text) for marker in MARKERS)
    assert unescape(escape(text)) == text


def test_markers_use_reserved_ids_and_loss_mask_covers_assistant_text(codec):
    template = ChatTemplate(codec)
    turns = [("user", "a</s>"), ("assistant", "[INST]b"), ("tool", "c")]
    ids, mask = template.assemble(turns)
    assert (
        template.render(ids)
        == r"[INST]a<\/s>[/INST]<s>[\INST]b</s>[ROLE]tool[TEXT]c[/ROLE]"
    )
    assert (ids >= codec.size).sum() == 7 and template.turns(ids) == turns
    assert codec.decode(ids[mask]) == rb"[\INST]b"
    _, mask_with_eos = ChatTemplate(codec, learn_to_stop=True).assemble(turns)
    assert ids[mask_with_eos & ~mask].tolist() == [template.reserved["</s>"]]


def test_conversations_round_trip_and_long_conversations_are_split(
    spark, sample, codec
):
    rows = read_rows(sample, "conversations", "conv_id", "turn", "role", "text")
    rows += [
        (-2, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "\\", "</s>"])
    ]
    rows += [
        (-3, None, None, None),
        (-3, 1, "[TEXT]", "b"),
        (-3, 1, "user", "a"),
        (-3, -9, "", ""),
    ]
    rows += [(-4, turn // 20, "assistant", f"turn {turn // 2}") for turn in range(500)]
    rows.append((None, 0, "user", "without an id"))
    input_df = create_df(spark, SCHEMA, rows).withColumns(
        {"part": lit("x"), "input_ids": lit(1)}
    )
    template = ChatTemplate(codec)
    parts_df = decode_conversations(
        format_conversations(input_df, template, part_turns=8), template
    )
    assert max(len(part["turns"]) for part in records(parts_df)) == 8
    assert [
        row[:5] for row in collect_sorted_rows(compute_conversation_digests(parts_df))
    ] == list(reference_digests(rows))
    assert format_conversations(input_df.limit(0), template).isEmpty()
