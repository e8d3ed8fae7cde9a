"""Normalize obfuscated identifiers while tracking each character's offset in the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

# An edit replaces text[start:end]. A transducer takes a text and yields its edits left to right.
Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Cyrillic letters, Greek letters and punctuation, mapped to the ASCII characters they resemble.
_HOMOGLYPHS = {
    "АВЕКМНОРСТУХЅІЈ": "ABEKMHOPCTYXSIJ",
    "аеорсухѕіјһӏԁԛԝ": "aeopcyxsijhldqw",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αικνορυ": "aikvopu",
    "‐‑‒–−。｡": "-----..",
}
# ASCII letters that resemble digits within a number.
_DIGIT_HOMOGLYPHS = {"O": "0", "o": "0", "I": "1", "l": "1"}
# Soft hyphen, zero-width characters, direction marks, word joiner and byte order mark.
_INVISIBLE_CHARS = "\u00ad\u200b-\u200f\u2060\ufeff"
# ASCII and accented Latin letters are never treated as obfuscation.
_UNUSUAL_CHAR_PATTERN = "[^\x00-\x9fÀ-ž]"

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS_BY_NAME = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGITS_BY_NAME["oh"] = "0"
# Spelled-out forms of "@" and ".", and the top-level domains required to treat a bare "at" as "@".
_AT_NAMES = "at|arobase|arroba"
_DOT_NAMES = "dot|punkt|point|punto"
_TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|biz|io|co|eu|us|uk|ca|au|de|fr|es|it|nl|ch|ru|jp|example"
)

_DIGIT_HOMOGLYPH_PATTERN = f"[{''.join(_DIGIT_HOMOGLYPHS)}]"
_DIGIT_NAME_PATTERN = f"(?:{'|'.join(_DIGITS_BY_NAME)})"
_BRACKETED_TEMPLATE = r" {{0,3}}[\[({{<] ?(?:{}) ?[\])}}>] {{0,3}}"
_BRACKETED_AT = _BRACKETED_TEMPLATE.format(f"{_AT_NAMES}|@")
_BRACKETED_DOT = _BRACKETED_TEMPLATE.format(rf"{_DOT_NAMES}|\.")
_OBFUSCATED_DOT = rf"(?:{_BRACKETED_DOT}| (?:{_DOT_NAMES}|\.) |_dot_)"
# A domain label has at most 63 characters, which keeps every lookahead short.
_DOMAIN_LABEL = rf"(?:[a-z0-9-]{{1,63}}+(?:\.|{_OBFUSCATED_DOT}))"
_DOMAIN = rf"{_DOMAIN_LABEL}{{1,8}}(?:{_TOP_LEVEL_DOMAINS})\b"
_DIGIT_SEPARATOR = rf"(?:{_OBFUSCATED_DOT}|[ ,.()-]{{1,3}})"

# The standard transducers only change texts that match this pattern. It is RE2-compatible.
OBFUSCATION_PREFILTER = "{}|(?i:{})".format(
    _UNUSUAL_CHAR_PATTERN,
    "|".join(
        [
            f"{_DIGIT_NAME_PATTERN}{_DIGIT_SEPARATOR}(?:{_DIGIT_NAME_PATTERN}|[0-9])|[0-9]{_DIGIT_SEPARATOR}{_DIGIT_NAME_PATTERN}",
            rf"[0-9]{_DIGIT_HOMOGLYPH_PATTERN}|\b{_DIGIT_HOMOGLYPH_PATTERN}+[0-9]",
            r"(?:plus ?|\+ )[0-9]",
            rf"(?: @|@ |[ _-](?:{_AT_NAMES})[ _-])[a-z0-9.-]*\.(?:{_TOP_LEVEL_DOMAINS})",
            _BRACKETED_AT,
            _OBFUSCATED_DOT,
        ]
    ),
)


class RewrittenText:
    """A text with edits applied, and a mapping back to its source offsets."""

    def __init__(self, source: str, edits: Iterable[Edit]) -> None:
        # For each edit: its start and end offsets in the output and in the source.
        self._starts, self._edits = [0], [(0, 0, 0)]
        parts, source_pos, output_pos = [], 0, 0
        for start, end, replacement in edits:
            parts += [source[source_pos:start], replacement]
            self._starts.append(output_pos + start - source_pos)
            source_pos = end
            output_pos = self._starts[-1] + len(replacement)
            self._edits.append((output_pos, start, end))
        self.text = "".join([*parts, source[source_pos:]])

    def source_of(self, index: int) -> tuple[int, int]:
        """Return the source span that produced the character at ``index``."""
        output_end, start, end = self._edits[bisect_right(self._starts, index) - 1]
        if index < output_end:
            return start, end
        return end + index - output_end, end + index - output_end + 1


class NormalizedText:
    """A text with a sequence of transducers applied."""

    def __init__(self, text: str, transducers: Iterable[Transducer]) -> None:
        self._steps = []
        for transducer in transducers:
            self._steps.append(RewrittenText(text, transducer(text)))
            text = self._steps[-1].text
        self.text = text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of ``text`` back to its span in the original text."""
        for step in reversed(self._steps):
            start = step.source_of(start)[0]
            end = step.source_of(end - 1)[1]
        return start, end


def build_standard_transducers() -> list[Transducer]:
    """Build transducers for homoglyphs, then spelled-out digits, then obfuscated "+", "@" and "."."""
    spaced_at = f"( (?:{_AT_NAMES}) )"
    return [
        _build_regex_transducer(f"([{_INVISIBLE_CHARS}]+)", ""),
        _build_homoglyph_transducer(),
        _build_digit_homoglyph_transducer(),
        _build_spelled_digit_transducer(),
        _build_regex_transducer(r"(\bplus ?|(?<![0-9] )\+ )(?=[0-9])", "+"),
        _build_regex_transducer(f"({_BRACKETED_AT})", "@"),
        _build_regex_transducer(f"( @ ?|@ |_at_|-at-)(?={_DOMAIN})", "@"),
        # To avoid false positives such as "sold at example.com", replace "at" only before a domain
        # with an obfuscated dot, or after a local part that is not a plain word.
        _build_regex_transducer(
            rf"{spaced_at}(?=[a-z0-9.-]++{_OBFUSCATED_DOT})(?={_DOMAIN})", "@"
        ),
        _build_regex_transducer(
            rf"(?:[._][a-z0-9]++|[a-z][0-9]++){spaced_at}(?={_DOMAIN})", "@"
        ),
        _build_regex_transducer(f"(?<=[a-z0-9])({_OBFUSCATED_DOT})(?=[a-z0-9])", "."),
    ]


def _build_regex_transducer(pattern: str, replacement: str) -> Transducer:
    """Build a transducer that replaces the first capture group of each match."""
    compiled = re.compile(pattern, re.ASCII | re.IGNORECASE)
    return lambda text: (
        (*match.span(1), replacement) for match in compiled.finditer(text)
    )


def _build_homoglyph_transducer() -> Transducer:
    """Map listed homoglyphs, full-width, styled and circled forms, and Unicode digits to ASCII."""
    ascii_by_char = {}
    for char in map(chr, range(0xA0, 0x20000)):
        normalized = unicodedata.normalize("NFKC", char)
        if char.isdecimal():
            ascii_by_char[char] = str(unicodedata.decimal(char))
        elif len(normalized) == 1 and normalized.isascii():
            ascii_by_char[char] = normalized
    for homoglyphs, ascii_chars in _HOMOGLYPHS.items():
        ascii_by_char.update(zip(homoglyphs, ascii_chars, strict=True))
    unusual_pattern = re.compile(_UNUSUAL_CHAR_PATTERN)
    return lambda text: (
        (*match.span(), ascii_by_char[match[0]])
        for match in unusual_pattern.finditer(text)
        if match[0] in ascii_by_char
    )


def _build_digit_homoglyph_transducer() -> Transducer:
    """Map letters to digits in words with at least one digit and otherwise only digit homoglyphs."""
    number_pattern = re.compile(
        rf"\b{_DIGIT_HOMOGLYPH_PATTERN}*+[0-9](?:[0-9]|{_DIGIT_HOMOGLYPH_PATTERN})*+\b"
    )
    letter_pattern = re.compile(_DIGIT_HOMOGLYPH_PATTERN)
    return lambda text: (
        (*match.span(), _DIGIT_HOMOGLYPHS[match[0]])
        for word in number_pattern.finditer(text)
        for match in letter_pattern.finditer(text, *word.span())
    )


def _build_spelled_digit_transducer() -> Transducer:
    """Map digit names within a longer number to digits, removing separators between adjacent names."""
    token_pattern = rf"(?:{_DIGIT_NAME_PATTERN}|[0-9]++)\b"
    number_pattern = re.compile(
        rf"\b{token_pattern}(?:{_DIGIT_SEPARATOR}{token_pattern})++", re.IGNORECASE
    )
    name_pattern = re.compile(
        rf"\b({_DIGIT_NAME_PATTERN})\b((?:, |[ ,-])(?={_DIGIT_NAME_PATTERN}\b))?",
        re.IGNORECASE,
    )

    def generate_edits(text: str) -> Iterator[Edit]:
        for number_match in number_pattern.finditer(text):
            name_matches = list(name_pattern.finditer(text, *number_match.span()))
            # Treat a single digit name before or after a number as an ordinary word.
            if len(name_matches) == 1 and {*name_matches[0].span()} & {
                *number_match.span()
            }:
                continue
            for match in name_matches:
                yield *match.span(1), _DIGITS_BY_NAME.get(match[1].lower(), match[1])
                if match[2]:
                    yield *match.span(2), ""

    return generate_edits
