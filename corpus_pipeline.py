"""Pipeline that cleans raw documents and produces a packing plan for training sequences.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from sanimart.llm.corpus import read_table, resolve_tokenizer_path
from sanimart.llm.jobs import (
    PACKING_TOKENIZER,
    TOXICITY_THRESHOLD,
    train_toxicity_model,
)
from sanimart.llm.packing import pack_documents
from sanimart.llm.personal_data import redact
from sanimart.llm.repeats import remove_duplicate_spans
from sanimart.llm.simhash import drop_near_duplicates
from sanimart.llm.toxicity import drop_toxic
from sanimart.sources.scratch import IterationState


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in `sf_dir`.

    Null and empty texts are kept.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans, dropping any document that has no words left as a result."""
    return remove_duplicate_spans(docs)


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. No documents are dropped."""
    return redact(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null or empty text counts as one token."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), with_ids=False
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("pii", without_personal_data),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each to Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    iteration_state = IterationState()
    for _, stage in STAGES:
        docs = iteration_state.advance(stage(spark, docs, sf_dir))
    return docs
