"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URI schemes and keywords that signal an identifier.
For each anchor, the parser for that PII kind finds the candidate's boundaries and validates it. Text without
anchors needs only that pass. Candidates of the same kind never overlap, and invalid candidates are not retried
from a later offset, so the runtime is linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridclime.llm.frames import batched_function

SPANS_TYPE = "array<struct<kind string, start int, end int>>"
_ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

# Parsers receive ASCII-lowercased text. Each pattern is applied at one position only.
_LOCAL_PART_CHARACTERS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"@[a-z0-9-]+(?:\.[a-z0-9-]+)+")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r"[\[({]at[\])}] ?[a-z0-9-]+(?:(?:\.| ?[\[({]dot[\])}] ?)[a-z0-9-]+)+"
)
_IPV4_SUFFIX_PATTERN = re.compile(r"(?:\.[0-9]+){3}")
_CARD_NUMBER_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE_PATTERN = re.compile(
    r"(?:tel|phone|mobile|fax)\.?: ?(\(?[0-9][ ().0-9-]{5,20}[0-9])(?![0-9])"
)
_URL_CREDENTIALS_PATTERN = re.compile(r"://([^\s/@:]{1,64}:[^\s/@]{1,128})@[a-z0-9\[]")
_IBAN_PATTERN = re.compile(r"iban\W{1,3}([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
_ACCOUNT_NUMBER_PATTERN = re.compile(
    r"(?:account|acct)\.? ?(?:number|no|#|:)\W{0,3}([0-9](?:[ -]?[0-9]){5,19})(?![0-9])"
)
_SSN_PATTERN = re.compile(
    r"(?:ssn|social security)(?: number| no)?\W{1,3}((?!000|666|9)[0-9]{3}-?[0-9]{2}-?[0-9]{4})\b"
)
_ADDRESS_PREFIX_PATTERN = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][a-z]+|[0-9]+(?:st|nd|rd|th))){1,3}\Z"
)
_STREET_SUFFIXES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive")
_STREET_SUFFIX_PATTERN = re.compile(rf" (?:{'|'.join(_STREET_SUFFIXES)})\b")
_MAX_ADDRESS_PREFIX_LENGTH = 80


class Span(NamedTuple):
    """A PII match, with offsets in code points. `end` is exclusive."""

    kind: str
    start: int
    end: int


class _AnchorMatch(NamedTuple):
    """An anchor at offset `at`. A candidate cannot start before `floor`, the end of the previous one of its kind."""

    original: str
    text: str
    at: int
    floor: int


class _Candidate(NamedTuple):
    start: int
    end: int
    is_valid: bool = True


def _find_start(
    site: _AnchorMatch, end: int, allowed_chars: frozenset[str] | str
) -> int:
    start = end
    while start > site.floor and site.text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _parse_email(site: _AnchorMatch) -> _Candidate | None:
    start = _find_start(site, site.at, _LOCAL_PART_CHARACTERS)
    domain = _DOMAIN_PATTERN.match(site.text, site.at)
    return _Candidate(start, domain.end()) if domain and start < site.at else None


def _parse_obfuscated_email(site: _AnchorMatch) -> _Candidate | None:
    local_part_end = site.at - site.text.endswith(" ", site.floor, site.at)
    start = _find_start(site, local_part_end, _LOCAL_PART_CHARACTERS)
    domain = _OBFUSCATED_DOMAIN_PATTERN.match(site.text, site.at)
    return (
        _Candidate(start, domain.end()) if domain and start < local_part_end else None
    )


def _parse_ip(site: _AnchorMatch) -> _Candidate | None:
    start = _find_start(site, site.at, string.digits)
    suffix = _IPV4_SUFFIX_PATTERN.match(site.text, site.at)
    if not suffix or start == site.at:
        return None
    octets = [octet.lstrip("0") for octet in site.text[start : suffix.end()].split(".")]
    return _Candidate(
        start,
        suffix.end(),
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_card(site: _AnchorMatch) -> _Candidate | None:
    if not (match := _CARD_NUMBER_PATTERN.match(site.text, site.at)):
        return None
    digits = _extract_digits(match[0])
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return _Candidate(*match.span(), 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)


def _parse_phone(site: _AnchorMatch) -> _Candidate | None:
    match = _INTERNATIONAL_PHONE_PATTERN.match(site.text, site.at)
    return match and _Candidate(
        *match.span(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_url_credentials(site: _AnchorMatch) -> _Candidate | None:
    match = _URL_CREDENTIALS_PATTERN.match(site.text, site.at)
    return match and _Candidate(*match.span(1))


def _parse_after_keyword(pattern: re.Pattern, site: _AnchorMatch) -> _Candidate | None:
    """Parse the value following a keyword that starts at a word boundary."""
    match = (
        None
        if site.text[site.at - 1 : site.at].isalnum()
        else pattern.match(site.text, site.at)
    )
    return match and _Candidate(*match.span(1))


def _parse_local_phone(site: _AnchorMatch) -> _Candidate | None:
    candidate = _parse_after_keyword(_LOCAL_PHONE_PATTERN, site)
    return candidate and candidate._replace(
        is_valid=7
        <= len(_extract_digits(site.text[candidate.start : candidate.end]))
        <= 15
    )


def _parse_iban(site: _AnchorMatch) -> _Candidate | None:
    """Parse an IBAN. Following words can look like IBAN groups, so drop trailing groups until the checksum passes."""
    candidate = _parse_after_keyword(_IBAN_PATTERN, site)
    groups = site.text[candidate.start : candidate.end].split(" ") if candidate else []
    while len(iban := "".join(groups)) >= 15:
        if (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        ):
            return _Candidate(candidate.start, candidate.start + len(" ".join(groups)))
        groups.pop()
    return None


def _parse_street_address(site: _AnchorMatch) -> _Candidate | None:
    suffix = _STREET_SUFFIX_PATTERN.match(site.original, site.at)
    prefix = suffix and _ADDRESS_PREFIX_PATTERN.search(
        site.original, max(site.floor, site.at - _MAX_ADDRESS_PREFIX_LENGTH), site.at
    )
    return prefix and _Candidate(prefix.start(), suffix.end())


# Anchors and parser for each PII kind, in the order spans are reported.
_PARSERS: dict[str, tuple[list[str], Callable[[_AnchorMatch], _Candidate | None]]] = {
    "email": (["@"], _parse_email),
    "ip": ([f".{digit}" for digit in string.digits], _parse_ip),
    "card": (list(string.digits), _parse_card),
    "phone": ([f"+{digit}" for digit in string.digits], _parse_phone),
    "spelled_email": (["[at]", "(at)", "{at}"], _parse_obfuscated_email),
    "local_phone": (["tel:", "tel.:", "phone:", "mobile:", "fax:"], _parse_local_phone),
    "login": (["://"], _parse_url_credentials),
    "iban": (["iban"], _parse_iban),
    "account": (
        ["account", "acct"],
        partial(_parse_after_keyword, _ACCOUNT_NUMBER_PATTERN),
    ),
    "ssn": (["ssn", "social security"], partial(_parse_after_keyword, _SSN_PATTERN)),
    "address": (
        [f" {word.lower()}" for word in _STREET_SUFFIXES],
        _parse_street_address,
    ),
}
PII_KINDS = tuple(_PARSERS)


def with_pii_spans(
    docs: DataFrame, text_col: str = "text", name: str = "spans"
) -> DataFrame:
    """Add an array of `(kind, start, end)` PII spans for the full text, in `PII_KINDS` order and then by start.

    Spans of different kinds may overlap. Null or empty text yields an empty array. All rows, including duplicates,
    and all columns are preserved, except that an existing `name` column is replaced. Empty input returns an empty
    DataFrame. No shuffle is required.
    """
    return docs.withColumn(name, batched_function(_detect_spans, SPANS_TYPE)(text_col))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the first span's kind. All rows are preserved, and null text or text
    without PII is unchanged.
    """
    return docs.withColumn(
        text_col, batched_function(_redact_batch, "string")(text_col)
    )


def _detect_spans(texts: pa.Array) -> pa.Array:
    return pa.array([spans for _, spans in _scan(texts)], _ARROW_SPANS)


def _redact_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_redact_text(text, spans) if spans else text for text, spans in _scan(texts)],
        pa.string(),
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan(texts: pa.Array) -> Iterator[tuple[str | None, list[Span]]]:
    automaton = ahocorasick.Automaton()
    for kind, (anchors, parser) in _PARSERS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor) - 1, kind, parser))
    automaton.make_automaton()

    for original, text in zip(
        texts.to_pylist(), pc.ascii_lower(texts.fill_null("")).to_pylist(), strict=True
    ):
        spans, min_starts = [], defaultdict(int)
        for end_index, (lookback, kind, parser) in automaton.iter(text):
            if end_index - lookback >= min_starts[kind] and (
                candidate := parser(
                    _AnchorMatch(original, text, end_index - lookback, min_starts[kind])
                )
            ):
                min_starts[kind] = candidate.end
                if candidate.is_valid:
                    spans.append(Span(kind, candidate.start, candidate.end))
        yield original, sorted(spans, key=lambda span: PII_KINDS.index(span.kind))
