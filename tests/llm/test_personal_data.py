"""Test PII detection and redaction against reference regexes. All addresses and numbers are fake."""

import hashlib
import random
import re

from sanimart.llm.jobs import personal_data_report
from sanimart.llm.personal_data import BootstrapSettings, find_personal_data, redact
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    read_rows,
    drop_null_ids,
)
from tests.support import NO_BROADCAST, create_isolated_session


def _extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _passes_luhn(digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_spans(row, bootstrapped):
    spans = (tuple(span.values()) for span in row["spans"])
    return [span for span in spans if (span[0] == "identifier") == bootstrapped]


def test_validated_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "+",
        "-",
        " ",
        "😀",
        "é",
        "_",
        "0",
        "1.2.3.4",
        "256",
        "0255",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111-1111",
        "+1 (555) 010-0000",
        "x",
        "(",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (3, texts[3]),
        (4, "other text a@b.c"),
    ]
    rows.append((-5, "é 10.0.0.1 " * 3000))
    actual = records(
        find_personal_data(documents(spark, rows), BootstrapSettings(iterations=0))
    )
    expected = [(doc_id, reference_spans(text)) for doc_id, text in drop_null_ids(rows)]
    assert sorted((row["doc_id"], get_spans(row, False)) for row in actual) == sorted(
        expected
    )


def test_bootstrapping_propagates_confidence_from_seeds_to_new_identifiers(spark):
    texts = [
        f"{generate_text(n, 20)} Phone: +1 555 010 00{n:02} {generate_text(n + 50, 9)}"
        for n in range(20)
    ]
    texts += [
        f"{generate_text(n, 9)} the 10.0.0.{n} {generate_text(n + 90, 9)}"
        for n in range(20)
    ]
    identifiers = [f"(555) 010-99{n}0" for n in range(5)]
    phone_texts = [f"😀 phone {x}" for x in identifiers]
    pager_texts = [f"Pager={x}" for x in identifiers]
    rows = [
        *enumerate([*texts, *phone_texts, *pager_texts]),
        (100, "pager AB-123456."),
        (101, "the 20240131"),
    ]
    rows.append((102, "PAGER (ana@intranet)"))
    actual = records(
        find_personal_data(
            documents(create_isolated_session(spark, NO_BROADCAST), rows)
        )
    )
    text_by_id = dict(rows)
    values = {
        text_by_id[row["doc_id"]][start:end]
        for row in actual
        for _, start, end in get_spans(row, True)
    }
    assert values == {*identifiers, "AB-123456", "ana@intranet"}


def test_redact_replaces_spans_with_placeholders_and_preserves_other_data(spark):
    rows = [
        (1, "é😀 a@b.example or 10.0.0.1."),
        (2, "+4111111111111111@x.y!"),
        *make_edge_case_rows(),
    ]
    input_df = documents(spark, [*rows, rows[0]])
    redacted_texts = {1: "é😀 [EMAIL] or [IP].", 2: "[EMAIL]!"}
    expected = [row for row in records(input_df) if row["doc_id"] is not None]
    for row in (row for row in expected if row["doc_id"] in redacted_texts):
        row.update(
            text=redacted_texts[row["doc_id"]],
            n_chars=len(redacted_texts[row["doc_id"]]),
        )
    assert sorted(records(redact(input_df)), key=str) == sorted(expected, key=str)


def test_sample_report_matches_reference(spark, sample):
    text_by_id = dict(read_rows(sample, "documents", "doc_id", "text"))
    report = records(personal_data_report(spark, sample))
    assert len(report) == len(text_by_id) and sum(row["n_email"] for row in report) > 0
    for row in report:
        spans = reference_spans(text_by_id[row["doc_id"]])
        assert row["spans"] == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
        assert all(row[f"n_{kind}"] == row["spans"].count(kind) for kind in RULES)
