"""Test anchor-based PII detection against full-text regex scans and hand-written cases. All PII here is synthetic."""

import hashlib
import random
import re

from gridclime.llm import queries
from gridclime.llm.pii import redact, with_pii_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    check_edge_case_output,
    documents,
    in_order,
    make_edge_case_documents,
)


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_valid_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_digits = [
        digit if position % 2 == 0 else digit * 2 - 9 * (digit > 4)
        for position, digit in enumerate(digits)
    ]
    return 13 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def _find_regex_spans(text: str) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def _detect_spans(spark, texts: list[str]) -> list[list[tuple]]:
    spans_per_doc = in_order(with_pii_spans(documents(spark, texts)), "spans")
    return [[tuple(span.values()) for span in spans] for spans in spans_per_doc]


def test_base_pii_types_match_regex_scan(spark):
    rng = random.Random(0)
    fragments = [
        *"0123456789....@@++--  ()aZ_é😀İ٣",
        "255",
        "256",
        "007",
        ".com",
        "a@b.c",
        "4111 1111 1111 1111",
        "1.2.",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    expected = list(map(_find_regex_spans, texts))
    assert _detect_spans(spark, texts) == expected
    assert {pii_type for spans in expected for pii_type, *_ in spans} == set(PATTERNS)


def test_detects_additional_pii_types_from_context_and_url_schemes(spark):
    cases = {
        "write to Jo.Doe [at] mail [dot] example.": (
            "spelled_email",
            "Jo.Doe [at] mail [dot] example",
        ),
        "Tel: (030) 555-0100, or write": ("local_phone", "(030) 555-0100"),
        "ftp://jo:made-up@host/file": ("login", "jo:made-up"),
        "IBAN: DE89 3704 0044 0532 0130 00 is it": (
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        "my account no. 0012-3456 there": ("account", "0012-3456"),
        "SSN 078-05-1120": ("ssn", "078-05-1120"),
        "é at 12b Upper Mill Road, left": ("address", "12b Upper Mill Road"),
    }
    for text, spans in zip(cases, _detect_spans(spark, list(cases)), strict=True):
        assert [(pii_type, text[start:end]) for pii_type, start, end in spans] == [
            cases[text]
        ]


def test_near_misses_produce_no_false_positives(spark):
    texts = [
        "IBAN DE88 3704 0044 0532 0130 00",
        "Hotel: 1234567 guests",
        "take into account 1000000 cases",
        "https://example.org:8080/a@b",
        "3 ways to cross the road on 5 Main Streets",
        "version 1.2.3, 10.0.0.256, 4111 1111 1111 1112, +1 234, @name",
    ]
    assert _detect_spans(spark, texts) == [[]] * len(texts)


def test_scans_anchor_heavy_texts_in_linear_time(spark):
    texts = [
        "1" * 200_000 + ".1.1.1",
        "a" * 200_000 + "@",
        "@" * 200_000,
        "+1" + " " * 200_000,
        "1.a" * 50_000,
    ]
    assert _detect_spans(spark, texts) == [[]] * len(texts)


def test_redact_replaces_pii_and_merges_overlapping_spans(spark):
    texts = [
        "é jo@example.org, 10.0.0.1.",
        "call +1 (555) 555-0100 now",
        "10.0.0.1@example.org 4111111111111111",
    ]
    expected = ["é [EMAIL], [IP].", "call [PHONE] now", "[EMAIL] [CARD]"]
    assert in_order(redact(documents(spark, texts)), "text") == expected


def test_edge_case_rows_have_no_pii_spans_and_are_unchanged(spark):
    docs = make_edge_case_documents(spark)
    assert check_edge_case_output(with_pii_spans(redact(docs)), "spans") == [[]] * len(
        EDGE_CASE_TEXTS
    )
    assert with_pii_spans(redact(docs.limit(0))).collect() == []


def test_personal_data_query_matches_regex_scan(spark, small_dir):
    texts = dict(
        queries.read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    )
    rows = queries.personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = _find_regex_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        counts = [sum(span[0] == pii_type for span in spans) for pii_type in PATTERNS]
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]
