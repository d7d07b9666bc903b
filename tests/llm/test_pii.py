"""All addresses and numbers in these tests are synthetic."""

import random
import re

import pytest

from quotemarket.llm.deobfuscation import Rewrite
from quotemarket.llm.pii import find_personal_data, find_spans, redact_personal_data
from tests.llm.support import assert_extra_columns_preserved, table
from tests.support import records


def reference_pii_spans(text: str) -> list[tuple]:
    """Find email, IP, card and phone spans with an unoptimised reference implementation."""

    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_luhn_valid(candidate: str) -> bool:
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 13 <= len(extract_digits(candidate)) <= 19
            and is_luhn_valid(candidate),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, regex, is_valid in detectors
        for match in re.finditer(regex, text)
        if is_valid(match[0])
    ]


def test_unobfuscated_spans_match_reference():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"@@....+-_ (a😀",
        "0",
        "17",
        "255",
        "256",
        "0001",
        "4111111111111111",
        "b.c",
        "1.2.",
        "+1 555",
        " dot ",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=25))
        expected = reference_pii_spans(text)
        assert [span[:3] for span in find_spans(text) if not span.disguised] == expected
        seen_kinds.update(kind for kind, _, _ in expected)
    assert len(seen_kinds) == 4


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo(AT)example.org"),
        ("email", "jo dot smith at mail dot example dot org"),
        ("email", "jo at example (dot) net"),
        ("email", "jo @ example . com"),
        ("email", "jоhn@exаmple.com"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "o\u200bﬃce@exam\u00adple.com"),
        ("ip", "192 dot 0 dot 2 dot 17"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("card", "four" + " one" * 15),
        ("card", "4111-1111-eins eins eins eins-1111"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("phone", "plus one five five five zero one zero zero one nine nine"),
        ("phone", "＋1 (555) 010‑zero one 99"),
    ],
)
def test_obfuscated_identifier_maps_to_source_offsets(kind, disguise):
    prefix = "😀 ﬁrst\u200b, two (dot) of them: "
    assert (kind, len(prefix), len(prefix + disguise), True) in find_spans(
        f"{prefix}{disguise}, ½ more"
    )


@pytest.mark.parametrize(
    "text",
    [
        "Meet at the point of no return at nine.",
        "One or two, plus three.",
        "Look at example.com",
        "İ ſix K",
    ],
)
def test_ordinary_prose_is_not_flagged(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    ("at", "dot"),
    [
        *(("at", dot) for dot in ("dot", "(dot)", "punkt", "(point)", "punto")),
        ("arobase", "point"),
        ("[at]", "point"),
    ],
)
@pytest.mark.parametrize(
    "ending", ["it", "se", "in", "ai", "me", "ZA", "dev", "museum"]
)
def test_detects_spelled_out_emails_with_country_code_or_generic_tlds(at, dot, ending):
    address = f"jo {at} example {dot} {ending}"
    assert find_spans(f"{address}, please") == [("email", 0, len(address), True)]


@pytest.mark.parametrize(
    "address",
    [
        "jo at example dot photography",
        "jo at example [.] xn--p1ai",
        "jo at a dot example dot it",
        "jo at a point fr",
    ],
)
def test_detects_emails_with_uncommon_tlds_and_labels(address):
    assert find_spans(address) == [("email", 0, len(address), True)]


@pytest.mark.parametrize(
    "text",
    [
        "But at this point it ends.",
        "So at one point in May",
        "Look at the dot in it",
        "at boiling point water",
        "The bus waits at meeting point to the left",
        "It peaks at break point as expected",
        "at this point test it",
    ],
)
def test_phrases_resembling_spelled_out_domains_are_not_flagged(text):
    assert find_spans(f"Well {text}") == []


def test_trailing_article_is_not_parsed_as_digit():
    assert find_spans("+1 555 010 0199 un jour") == [("phone", 0, 15, False)]
    assert ("phone", 0, 21, True) in find_spans("+1 555 010 01 neuf un")


def test_rewrite_maps_each_character_to_source_span():
    rewrite = Rewrite("abcdefgh", [(0, 1, ""), (2, 4, "X"), (4, 5, ""), (5, 6, "YYY")])
    assert rewrite.text == "bXYYYgh"
    source_spans = [rewrite.source_span(offset, offset + 1) for offset in range(7)]
    assert source_spans == [(1, 2), (2, 4), (5, 6), (5, 6), (5, 6), (6, 7), (7, 8)]


@pytest.mark.parametrize("unit", ["a", "7", "1.", " ", "(", " at a", "+1", "a@"])
def test_long_repetitive_input_takes_linear_time(unit):
    text = unit * 50_000 + ", jo@example.com"
    assert ("email", len(text) - 14, len(text), False) in find_spans(text)


def test_documents_are_annotated_and_redacted(spark):
    text = "Ask jo [at] example [dot] com or 192.0.2.1."
    docs_df = table(
        spark, [(1, text), (1, text), (None, "nothing"), (2, None), (3, "")]
    )
    actual = records(redact_personal_data(find_personal_data(docs_df)))
    assert sorted(
        ((row["text"], len(row["personal_data"])) for row in actual), key=repr
    ) == [
        ("", 0),
        *[("Ask [EMAIL] or [IP].", 2)] * 2,
        ("nothing", 0),
        (None, 0),
    ]
    assert_extra_columns_preserved(actual)
    assert records(find_personal_data(table(spark, []))) == []
