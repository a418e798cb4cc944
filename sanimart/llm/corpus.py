"""Corpus table readers and DataFrame helpers shared by the operators."""

import os
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    struct,
    transform,
    when,
)

from sanimart.llm.batches import CHUNK_BYTES
from sanimart.operators.joins import broadcast_if_small

# Word delimiters: a word is a run of any other characters.
WHITE_SPACE = r"\x20\x09-\x0D"
# Join key for attaching results to rows. Includes the text hash in case two texts share an id.
TEXT_KEY = ["doc_id", "text_hash"]
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return Path(directory) / name


def select_texts(documents: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, dropping null ids and filling null texts with ""."""
    return documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols,
    )


def with_text_key(texts_df: DataFrame) -> DataFrame:
    """Add the `text_hash` column needed to join on `TEXT_KEY`."""
    return texts_df.withColumn("text_hash", F.hash("text"))


def has_words(text: Column) -> Column:
    return text.rlike(f"[^{WHITE_SPACE}]")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


class _CloudpickleWrapper:
    """Serializes a value with cloudpickle, as in a task closure, so its class code is included."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(rows: DataFrame, value: object) -> Broadcast:
    """Broadcast a model of bounded size. Workers reuse the model and its caches across tasks."""
    return rows.sparkSession.sparkContext.broadcast(_CloudpickleWrapper(value))


@contextmanager
def small_batches(rows: DataFrame, size: int = CHUNK_BYTES) -> Iterator[None]:
    """Limit Arrow batches to `size` bytes within the block, unless the session already sets a limit.

    Spark's default batches hold tens of megabytes of text, and each task keeps several copies
    off-heap. The batch size does not affect results.
    """
    conf = rows.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is not None:
        yield
        return
    conf.set(ARROW_BATCH_BYTES_CONF, size)
    try:
        yield
    finally:
        conf.unset(ARROW_BATCH_BYTES_CONF)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def apply_edits(
    documents: DataFrame,
    edits_df: DataFrame,
    rewrite: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply `rewrite(text, edits)` to the documents that have edits, preserving all columns.

    `edits_df` has one row per `TEXT_KEY` and an `edits` column. Documents whose text is rewritten
    to null are dropped. If there is an `n_chars` column, it is updated to match the new text.
    """
    keyed_df = with_text_key(select_texts(documents, struct("*").alias("row")))
    is_edited = col("edits").isNotNull()
    new_text = col("new_text")
    rewritten_df = keyed_df.join(
        broadcast_if_small(edits_df), TEXT_KEY, "left"
    ).withColumn(
        # Use a generator (explode), since filtering on a plain column would evaluate it twice.
        "new_text",
        explode(array(when(is_edited, rewrite(col("text"), col("edits"))))),
    )
    updated_row = col("row").withField("text", new_text)
    if "n_chars" in documents.columns:
        length = F.length(new_text).cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    return (
        rewritten_df.filter(~is_edited | new_text.isNotNull())
        .select(when(is_edited, updated_row).otherwise(col("row")).alias("row"))
        .select("row.*")
    )
