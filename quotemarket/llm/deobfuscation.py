"""Deobfuscate addresses and numbers while tracking each character's offset in the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

# Maps Cyrillic and Greek letters, dots and dashes to their ASCII look-alikes.
_HOMOGLYPHS = {
    **dict(zip("аеіјорсѕухАВЕІЈКМНОРСЅТХ", "aeijopcsyxABEIJKMHOPCSTX", strict=True)),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict(zip("。·‐‒–—−", "..-----", strict=True)),
}

# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# Spelled-out forms of "@" and "." in the same languages.
_AT = "at|ät|arobase|arroba"
_DOT = "dot|punkt|point|punto"

# Matches any character except ASCII and accented Latin letters, which need no deobfuscation.
_UNUSUAL_CHAR = re.compile(r"[^\x00-\x7fÀ-ſ]")
_DIGIT_NAME = re.compile(
    rf"\b({'|'.join(_DIGITS)})\b(?:[ -](?=[0-9]|(?:{'|'.join(_DIGITS)})\b))?",
    re.IGNORECASE,
)
_PLUS = re.compile(r"(?:plus|Plus|PLUS)(?<!\w....) ?(?=[0-9])|\+ (?=[0-9])")
_BRACKETED = re.compile(
    rf"[(\[{{<] ?(?:({_AT}|@)|{_DOT}|\.) ?[)\]}}>] ?", re.IGNORECASE
)
_SPACED_DOT = re.compile(rf" (?<=[a-z0-9] )(?:{_DOT}|\.) (?=[a-z0-9])", re.IGNORECASE)
_SPACED_AT = re.compile(r" @ ?|@ ")
_OBFUSCATED_DOT = rf"(?: (?:{_DOT}) | ?[(\[{{<] ?(?:{_DOT}|\.) ?[)\]}}>] ?)"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"
_ANY_TLD = "[a-z]{2,63}+"
# Common top-level domains. The ambiguous ones are also English words.
_UNAMBIGUOUS_TLDS = (
    "com|org|edu|gov|biz|io|co|eu|uk|ca|au|de|ch|fr|es|mx|nl|pl|ru|cn|jp|br"
)
_AMBIGUOUS_TLDS = "net|info|us|example|test"
# Avoids false positives on prose like "Look at the dot in it". An earlier transducer has replaced "one" with "1".
_PROSE_DOT_PHRASE = (
    r"(?:a|the|this|that|some|any|1|no|each|every|which|what|another) dot [a-z]++\b"
)


def _build_domain_pattern(tld_pattern: str, allow_bare_point: bool) -> str:
    """Build a regex matching a domain with at least one obfuscated dot."""
    dot = _OBFUSCATED_DOT if allow_bare_point else f"(?! point ){_OBFUSCATED_DOT}"
    return rf"(?:{_DOMAIN_LABEL}\.){{0,8}}{_DOMAIN_LABEL}{dot}(?:{_DOMAIN_LABEL}(?:\.|{dot})){{0,8}}(?:{tld_pattern})\b"


# Match an unbracketed word for "@" only before an obfuscated domain. "At" and "point" are common in English, as in
# "waits at meeting point to the left", so that combination requires an unambiguous TLD.
_SPELLED_AT = re.compile(
    rf" (?:{_AT}) (?={_build_domain_pattern(_ANY_TLD, True)})"
    rf"(?=(?<! at )|{_build_domain_pattern(_UNAMBIGUOUS_TLDS, True)}|{_build_domain_pattern(_AMBIGUOUS_TLDS, False)}"
    rf"|(?!{_PROSE_DOT_PHRASE}(?!\.[a-z]|{_OBFUSCATED_DOT})){_build_domain_pattern(_ANY_TLD, False)})",
    re.IGNORECASE,
)

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]


class Rewrite:
    """Text with ``(start, end, replacement)`` edits applied. Edits must be sorted and must not overlap."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        self._starts: list[int] = []
        self._edits: list[tuple[int, int, int]] = []
        segments, source_pos, output_pos = [], 0, 0
        for start, end, replacement in edits:
            segments += source[source_pos:start], replacement
            output_pos += start - source_pos
            self._starts.append(output_pos)
            output_pos = output_pos + len(replacement)
            source_pos = end
            self._edits.append((output_pos, start, end))
        self.text = "".join([*segments, source[source_pos:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text back to its span in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        index = bisect_right(self._starts, position) - 1
        if index >= 0:
            output_end, source_start, source_end = self._edits[index]
            if position < output_end:
                return source_start, source_end
            position += source_end - output_end
        return position, position + 1


def homoglyphs(text: str) -> Iterator[Edit]:
    """Yield edits that fold homoglyphs, wide or styled forms and non-ASCII digits to ASCII and drop invisible marks."""
    for match in _UNUSUAL_CHAR.finditer(text):
        if unicodedata.category(match[0]) in ("Cf", "Mn", "Me"):
            yield *match.span(), ""
            continue
        normalised = unicodedata.normalize("NFKC", match[0])
        replacement = "".join(
            _HOMOGLYPHS.get(char) or str(unicodedata.digit(char, char))
            for char in normalised
        )
        if replacement.isascii():
            yield *match.span(), replacement


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits to numerals and join them to any following digit.

    A standalone "un" is treated as the French article and left unchanged.
    """
    prev_end = None
    for match in _DIGIT_NAME.finditer(text):
        is_article = match[0].lower() == "un" and match.start() != prev_end
        if not is_article and (digit := _DIGITS.get(match[1].lower())):
            yield *match.span(), digit
        prev_end = match.end()


def bracketed_symbols(text: str) -> Iterator[Edit]:
    """Yield edits that replace ``[at]``, ``(dot)``, ``{.}`` and similar with the symbol, dropping adjacent spaces."""
    prev_end = 0
    for match in _BRACKETED.finditer(text):
        has_leading_space = match.start() > prev_end and text[match.start() - 1] == " "
        yield match.start() - has_leading_space, match.end(), "@" if match[1] else "."
        prev_end = match.end()


def _make_regex_transducer(pattern: re.Pattern, replacement: str) -> Transducer:
    return lambda text: (
        (*match.span(), replacement) for match in pattern.finditer(text)
    )


TRANSDUCERS: tuple[Transducer, ...] = (
    homoglyphs,
    spelled_digits,
    _make_regex_transducer(_PLUS, "+"),
    _make_regex_transducer(_SPELLED_AT, "@"),
    bracketed_symbols,
    _make_regex_transducer(_SPACED_AT, "@"),
    _make_regex_transducer(_SPACED_DOT, "."),
)


class DeobfuscatedText:
    """Text rewritten by a chain of transducers, with a mapping back to the original code point offsets."""

    def __init__(self, text: str, transducers: Iterable[Transducer] = TRANSDUCERS):
        self.text = text
        self._rewrites = []
        for transducer in transducers:
            self._rewrites.append(Rewrite(self.text, transducer(self.text)))
            self.text = self._rewrites[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for rewrite in reversed(self._rewrites):
            start, end = rewrite.source_span(start, end)
        return start, end
