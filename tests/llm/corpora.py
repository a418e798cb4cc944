"""Test corpora and shared helpers. All text is synthetic."""

import base64
import random
import re
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from sanimart.llm.bpe import SPLIT_PATTERN

SYLLABLES = re.findall("..", "babebibocacodadedifafigalalelilomameminanopararisasetaté")
FUNCTION_WORDS = "the of and to in is that it".split()
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = "row edits new_text text_hash spans cuts score count fingerprint toxic weight".split()


def generate_text(
    seed: int, num_words: int, function_words: list[str] = FUNCTION_WORDS
) -> str:
    """Generate synthetic eight-word sentences in which about a third are function words."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.33:
            return rng.choice(function_words)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))

    sentences = (
        " ".join(random_word() for _ in range(min(8, num_words - i)))
        for i in range(0, num_words, 8)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ÉCOLE École 😀😀 naïve no-break em \x00 \x1c é ΟΔΟΣ 日本語 it's <|endoftext|>",
    "a" * 50_000,
    "1 " * 30_000,
    generate_text(0, 25_000),
]


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, Unicode and very long texts, plus a duplicate and a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*rows, rows[4], (None, "a text without an id")]


def drop_null_ids(rows: list[tuple]) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def documents(
    spark: SparkSession, rows: list[tuple], langs: Mapping | None = None
) -> DataFrame:
    """Build a multi-partition documents DataFrame with conflicting columns from (id, text) rows."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(
            [(langs or {}).get(doc_id, "en") for doc_id, _ in rows], pa.string()
        ),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if t is None else len(t) for _, t in rows], pa.int64()
        ),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def read_rows(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(source_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def load_tiktoken_encoding(path: Path) -> tiktoken.Encoding:
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
