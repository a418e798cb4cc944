"""Detects and redacts personal data (PII) using only DataFrame functions.

Validated e-mail addresses, IP addresses, card and phone numbers are the seeds. Their surrounding
words become context patterns, such as "phone _" or "_ expires on". Patterns and the values they
match form a bipartite graph, over which confidence is propagated iteratively from the seeds
(Agichtein and Gravano: Snowball, 2000). This discovers identifiers in formats that no rule covers.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_remove,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from sanimart.llm.corpus import (
    TEXT_KEY,
    bind_once,
    apply_edits,
    with_text_key,
    select_texts,
)
from sanimart.operators.joins import is_broadcastable, lookup_join, broadcast_if_small
from sanimart.sources.scratch import IterationState, materialize, materialized

DISCOVERED_KIND = "identifier"
# Cues (context n-grams) consist of lowercased alphanumeric tokens; punctuation is ignored.
TOKEN_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
CONTEXT_WINDOW_CHARS = 64


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(value)
    terms = transform(split(reverse(digits), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(digits).between(12, 19), passes_luhn).otherwise(False)


class PiiDetector(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]
    needs: str = ""


# Quantifiers are possessive and anchored to the start of a run. They match the same text as greedy
# ones, but run in linear time and constant stack space, even on a megabyte of digits or letters.
PII_DETECTORS = {
    "email": PiiDetector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        needs="@",
    ),
    "ip": PiiDetector(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4),
    "card": PiiDetector(r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    "phone": PiiDetector(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        needs="+",
    ),
    # Candidate identifiers: a token containing a digit or an @, plus any trailing digit groups.
    DISCOVERED_KIND: PiiDetector(
        r"(?<![\w./-])(?:\((?=[0-9]++\) [0-9])|[A-Za-z_./-]*+)[0-9@](?:[./@-]?\w)*+"
        r"(?:\)? \(?[0-9](?:[./-]?\w)*+)*+",
        lambda value: length(value) >= 6,
    ),
}
PII_KINDS = list(PII_DETECTORS)
SEED_KINDS = PII_KINDS[:-1]


class BootstrapSettings(NamedTuple):
    """Limits on confidence propagation from the seeds."""

    iterations: int = 3
    # A trusted pattern must match this many distinct accepted values and reach this confidence.
    min_support: int = 3
    min_confidence: float = 0.5


def find_personal_data(
    documents: DataFrame, bootstrap: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, sorted by start and then in PII_KINDS order.

    A span is (`kind`, `start`, `end`), with offsets in code points and an exclusive end. Spans of
    one kind are the leftmost non-overlapping matches; a match that fails validation is dropped
    entirely. Spans of different seed kinds may overlap, but a discovered span never overlaps
    another. Null and empty texts have no spans, long texts are not truncated, and duplicate rows
    each get their text's spans.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    texts = with_text_key(select_texts(documents))
    with_spans = texts.select(TEXT_KEY).join(
        broadcast_if_small(_find_spans(texts, bootstrap)), TEXT_KEY, "left"
    )
    return with_spans.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact(
    documents: DataFrame, bootstrap: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the first span's placeholder. Everything else, including
    null texts, is unchanged.
    """
    spans = _find_spans(with_text_key(select_texts(documents)), bootstrap)
    preceding_spans = (
        Window.partitionBy(TEXT_KEY)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resume_offset = coalesce(F.max("col.end").over(preceding_spans), lit(0))
    edit = struct(
        "pos", resume_offset.alias("resume"), "col.start", "col.end", "col.kind"
    )
    edits = (
        spans.select(*TEXT_KEY, posexplode("spans"))
        .select(*TEXT_KEY, edit.alias("edit"))
        .groupBy(TEXT_KEY)
        .agg(sort_array(collect_list("edit")).alias("edits"))
    )
    return apply_edits(documents, edits, _mask_spans)


def _mask_spans(text: Column, edits: Column) -> Column:
    def join_segments(chars: Column) -> Column:
        def build_segment(edit: Column) -> Column:
            prefix = array_join(
                F.slice(chars, edit.resume + 1, edit.start - edit.resume), ""
            )
            placeholder = concat(lit("["), upper(edit.kind), lit("]"))
            return when(edit.start >= edit.resume, concat(prefix, placeholder))

        return array_join(transform(edits, build_segment), "")

    suffix = substr(text, array_max(edits["end"]) + 1)
    return concat(bind_once(split(text, ""), join_segments), suffix)


@materialized
def _find_spans(texts: DataFrame, bootstrap: BootstrapSettings) -> DataFrame:
    """Return the `spans` of each text that contains PII."""
    mentions = materialize(_find_mentions(texts))
    is_seed = col("kind") != DISCOVERED_KIND
    accepted = _bootstrap_values(
        _build_pattern_value_graph(texts, mentions, bootstrap.min_support), bootstrap
    )
    discovered = lookup_join(
        mentions.filter(~is_seed), accepted, "value", "doc_id", "left_semi"
    )
    sorted_spans = sort_array(collect_list(struct("start", "rank", "end", "kind")))
    spans = transform(
        sorted_spans, lambda span: struct(span.kind, span.start, span.end)
    )
    return (
        mentions.filter(is_seed)
        .unionByName(discovered)
        .groupBy(TEXT_KEY)
        .agg(
            spans.cast("array<struct<kind: string, start: int, end: int>>").alias(
                "spans"
            )
        )
    )


def _extract_matches(kind: str) -> Column:
    """Extract a detector's matches, each with its preceding gap length and surrounding context."""
    text = col("text")
    detector = PII_DETECTORS[kind]

    def build_match_structs(gaps: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit(detector.pattern), 0),
            lambda value, index: struct(
                lit(kind).alias("kind"),
                lit(PII_KINDS.index(kind)).alias("rank"),
                index.alias("index"),
                length(gaps[index]).alias("gap"),
                length(value).alias("length"),
                detector.is_valid(value).alias("valid"),
                xxhash64(value).alias("value"),
                right(gaps[index], lit(CONTEXT_WINDOW_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_WINDOW_CHARS)).alias("after"),
            ),
        )

    matches = bind_once(split(text, detector.pattern), build_match_structs)
    return when(text.contains(detector.needs), matches).otherwise(array())


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Return seeds and candidate identifiers that overlap no seed, with offsets and patterns."""
    matches = (
        texts.filter(col("text").rlike("[0-9@]"))
        .select(*TEXT_KEY, inline(concat(*map(_extract_matches, PII_KINDS))))
        .repartition(*TEXT_KEY)
        .distinct()
    )
    running_window = Window.partitionBy(*TEXT_KEY, "rank").orderBy("index")
    with_offsets = (
        matches.withColumn(
            "end", F.sum(col("gap") + col("length")).over(running_window).cast("int")
        )
        .filter("valid")
        .withColumn("start", col("end") - col("length"))
    )
    is_seed = col("kind") != DISCOVERED_KIND
    text_window = Window.partitionBy(TEXT_KEY)
    max_seed_end = F.max(when(is_seed, col("end"))).over(text_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        text_window.orderBy(desc("start"))
    )
    overlaps_seed = coalesce(
        (max_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    return (
        with_offsets.withColumn("wanted", is_seed | ~overlaps_seed)
        .filter("wanted")
        .select(
            *TEXT_KEY,
            "kind",
            "rank",
            "start",
            "end",
            "value",
            _context_patterns().alias("patterns")
        )
    )


def _tokenize(text: str) -> Column:
    return array_remove(split(lower(text), TOKEN_SEPARATOR_PATTERN), "")


def _context_patterns() -> Column:
    """Return the unigram and bigram before and after a mention, as a `side` and a hashed `cue`."""

    def build_pattern(side: str, *positions: int) -> Column:
        tokens = _tokenize(side)
        cue = xxhash64(
            *(try_element_at(tokens, lit(position)) for position in positions)
        )
        pattern = struct(lit(side).alias("side"), cue.alias("cue"))
        return when(size(tokens) >= len(positions), pattern)

    before_patterns = [build_pattern("before", -1), build_pattern("before", -2, -1)]
    return array_compact(
        array(*before_patterns, build_pattern("after", 1), build_pattern("after", 1, 2))
    )


def _count_cue_occurrences(texts: DataFrame, cues: DataFrame) -> DataFrame:
    """Count the occurrences of each cue across the whole corpus."""
    tokens = col("tokens")
    bigrams = arrays_zip(
        tokens.alias("token"), F.slice(tokens, 2, size(tokens)).alias("next")
    )
    cue_hashes = array(xxhash64("token"), xxhash64("token", coalesce("next", lit(""))))
    occurrences = (
        texts.select(_tokenize("text").alias("tokens"))
        .select(inline(bigrams))
        .select(explode(cue_hashes).alias("cue"))
    )
    if is_broadcastable(cues):
        occurrences = occurrences.join(broadcast(cues), "cue", "left_semi")
    return occurrences.groupBy("cue").agg(count("*").alias("occurrences"))


@materialized
def _build_pattern_value_graph(
    texts: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Build one edge per pattern and value, with a `seed` flag and the pattern's `trials`.

    A trial is a distinct value, or an occurrence of the cue next to ordinary text. Duplicate
    documents therefore add no evidence, and a stop word like "the" never becomes a trusted pattern.
    """
    edges = materialize(
        mentions.select("value", "kind", inline("patterns"))
        .groupBy("side", "cue", "value")
        .agg(
            bool_or(col("kind") != DISCOVERED_KIND).alias("seed"),
            count("*").alias("mentions"),
        )
    )
    patterns = materialize(
        edges.groupBy("side", "cue")
        .agg(count("*").alias("values"), F.sum("mentions").alias("mentions"))
        .filter(col("values") >= min_support)
    )
    non_mention_count = greatest(col("occurrences") - col("mentions"), lit(0))
    trials = materialize(
        patterns.join(
            _count_cue_occurrences(texts, patterns.select("cue")), "cue"
        ).select("side", "cue", (col("values") + non_mention_count).alias("trials"))
    )
    return lookup_join(
        edges.drop("mentions"), trials, ["side", "cue"], "value", "inner"
    )


def _bootstrap_values(graph: DataFrame, bootstrap: BootstrapSettings) -> DataFrame:
    """Return the seeds and the values matched by trusted patterns, each with its `confidence`.

    A pattern's confidence is the sum of its values' confidences divided by (trials + 1). A value's
    confidence is the noisy-OR of its trusted patterns: 1 minus the probability that all are wrong.
    """
    state = IterationState()
    seeds = graph.filter("seed").select("value", lit(0.0).alias("doubt"))

    def update_confidence(error_probs: DataFrame) -> DataFrame:
        confidence = (1 - product("doubt")).alias("confidence")
        return state.advance(error_probs.groupBy("value").agg(confidence))

    accepted = update_confidence(seeds)
    for _ in range(bootstrap.iterations):
        confidence = F.sum("confidence") / (F.max("trials") + 1)
        trusted_patterns = materialize(
            lookup_join(graph, accepted, "value", "cue", "inner")
            .groupBy("side", "cue")
            .agg(
                F.round(confidence, 9).alias("confidence"), count("*").alias("support")
            )
            .filter(col("support") >= bootstrap.min_support)
            .filter(col("confidence") >= bootstrap.min_confidence)
        )
        if trusted_patterns.isEmpty():
            break
        matched_values = lookup_join(
            graph, trusted_patterns, ["side", "cue"], "value", "inner"
        )
        error_probs = matched_values.select(
            "value", (1 - col("confidence")).alias("doubt")
        )
        accepted = update_confidence(error_probs.unionByName(seeds))
    return accepted
