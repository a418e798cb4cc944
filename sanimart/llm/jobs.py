"""Jobs that run the operators on a directory of corpus tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from sanimart.llm import language_model, personal_data, search, toxicity
from sanimart.llm.bpe import ID_TYPE, BytePairCodec, encode_documents
from sanimart.llm.corpus import in_fold, read_table, resolve_tokenizer_path
from sanimart.llm.packing import pack_documents
from sanimart.llm.quality import judge_quality
from sanimart.llm.repeats import find_duplicate_spans
from sanimart.llm.simhash import near_duplicates

PACKING_TOKENIZER = "word_bpe_49k.json"
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the personal data (PII) in each document as `kind:start:end` spans.

    The counts and `base_sha256` cover the validated kinds; `spans` also includes discovered kinds.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    kinds = personal_data.SEED_KINDS
    return personal_data.find_personal_data(
        read_table(spark, source, "documents")
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packing_plan(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every document piece a sequence and offset, using sequences of 2,048 tokens."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        read_table(spark, source, "documents"), tokenizer_path, with_ids=False
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of them from training."""
    return language_model.score_documents(
        read_table(spark, source, "documents"), in_fold(7, 2)
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, and the removed spans."""
    removed_bytes = aggregate(
        "cuts", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return find_duplicate_spans(read_table(spark, source, "documents")).withColumn(
        "removed_bytes", removed_bytes
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    return near_duplicates(read_table(spark, source, "documents")).withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return judge_quality(read_table(spark, source, "documents"))


def _is_held_out_label() -> Column:
    return in_fold(3, 1)


def train_toxicity_model(documents: DataFrame, source: str) -> toxicity.Model:
    """Train on two thirds of the source's labels, holding out the rest for evaluation."""
    labels = read_table(documents.sparkSession, source, "labels")
    return toxicity.fit(documents, labels.filter(~_is_held_out_label()))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and supporting passages."""
    documents = read_table(spark, source, "documents")
    return toxicity.score_documents(
        documents, train_toxicity_model(documents, source)
    ).select(
        "doc_id",
        _is_held_out_label().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(resolve_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir))
    encoded_df = encode_documents(
        read_table(spark, source, "documents"), codec, with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, source: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Search all embeddings for the top k matches of each one whose id is divisible by `every`."""
    vectors = search.quantize_embeddings(read_table(spark, source, "embeddings"))
    return search.top_matches(vectors.filter(col("vec_id") % every == 0), vectors, k)
