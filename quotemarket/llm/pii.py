"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the raw text and again on its deobfuscated form, whose matches are mapped back to offsets in the
original text. Documents are processed independently, so no shuffle is needed.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quotemarket.llm.deobfuscation import DeobfuscatedText

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A PII match at code point offsets ``[start, end)``. ``disguised`` is true if it required deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


class Detector(NamedTuple):
    """A regex ``pattern`` with a substring prefilter (``sign``) and a check that matches must pass (``valid``)."""

    sign: str
    pattern: re.Pattern
    valid: Callable[[str], bool]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


# The first two patterns scan a long non-matching run only once, instead of retrying from every character.
DETECTORS = {
    "email": Detector(
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda text: "@" in text,
    ),
    "ip": Detector(
        ".", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip
    ),
    "card": Detector("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": Detector(
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``personal_data`` column of PII spans, sorted by kind (in ``DETECTORS`` order), start and end.

    Spans of different kinds may overlap, as may an obfuscated span and its plain-text part. Null and empty texts have
    no spans. Only ``text`` is read, with no length limit, so ids may be null or duplicated. Empty input returns no
    rows.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int, disguised: boolean>>")
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text.as_py() or "") for text in texts], pa.list_(_SPAN_TYPE)
        )

    return docs.withColumn("personal_data", find_spans_udf("text"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``. Nulls are preserved."""

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact(text) for text in texts.to_pylist()], texts.type
        )

    return docs.withColumn("text", redact_udf("text"))


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, skipping deobfuscated matches that exactly duplicate a plain-text match."""
    obfuscated_by_match = dict.fromkeys(_detect(text), False)
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text:
        for kind, start, end in _detect(deobfuscated.text):
            obfuscated_by_match.setdefault(
                (kind, *deobfuscated.source_span(start, end)), True
            )
    kinds = list(DETECTORS)
    spans = (
        Span(*match, is_obfuscated)
        for match, is_obfuscated in obfuscated_by_match.items()
    )
    return sorted(
        spans, key=lambda span: (kinds.index(span.kind), span.start, span.end)
    )


def redact(text: str) -> str:
    """Mask the PII in a text. Overlapping spans merge into one placeholder, labelled with the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (required_substring, pattern, is_valid) in DETECTORS.items():
        if required_substring in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
