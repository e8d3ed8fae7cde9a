"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Detection runs in two passes: on the raw text, and again on the deobfuscated text. Spans from the
second pass are mapped back to their offsets in the original text.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.llm.deobfuscation import (
    OBFUSCATION_PREFILTER,
    NormalizedText,
    Transducer,
    build_standard_transducers,
)
from wavetally.llm.frames import map_texts, sanitize_text

PII_TYPES = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Matches a fragment of any unobfuscated PII value, so most texts can skip the Python scan.
_PLAIN_PII_PREFILTER = r"@|\+[0-9]|[0-9]\.[0-9]+\.[0-9]|(?:[0-9][ -]?){12}"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)
Span = tuple[str, int, int, bool]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of each PII match in the full ``text``.

    Offsets are in code points, and ends are exclusive. IP address octets must be at most 255, card
    numbers must have 12 to 19 digits and pass the Luhn check, and phone numbers must have a ``+``
    and 9 to 15 digits. A span is flagged ``disguised`` if it only matches after normalizing
    homoglyphs, invisible characters, spelled-out digits and words for ``@`` and ``.``. Raw-text
    spans are always kept, so spans may overlap. They are sorted by start, then in ``PII_TYPES``
    order, then by end.

    A null or empty text has no spans. Each row is scanned independently, in linear time and without
    a shuffle, so duplicate rows are preserved. Other columns pass through; an existing ``spans``
    column is replaced.
    """
    return docs.withColumn("spans", _build_findings_column(redact=False)["spans"])


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a tag such as ``<EMAIL>``.

    Overlapping spans share the first span's tag. Null texts and all other columns are unchanged.
    """
    return docs.withColumn(
        "text", F.coalesce(_build_findings_column(redact=True)["redacted"], "text")
    )


def find_pii_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Return raw-text spans, plus obfuscated spans that no raw span of the same type covers."""
    raw_spans = _detect(text)
    normalized = NormalizedText(text, transducers)
    spans = [
        (pii_type, *span, False)
        for pii_type in PII_TYPES
        for span in raw_spans[pii_type]
    ]
    if normalized.text != text:
        for pii_type, matches in _detect(normalized.text).items():
            for start, end in (normalized.source_span(*span) for span in matches):
                insert_index = bisect_right(raw_spans[pii_type], (start, len(text)))
                if not insert_index or raw_spans[pii_type][insert_index - 1][1] < end:
                    spans.append((pii_type, start, end, True))
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2]))


def _build_findings_column(redact: bool) -> Column:
    """Build a struct of ``spans`` and ``redacted`` text (null unless requested and PII is found)."""
    transducers = build_standard_transducers()

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        plain_mask = pc.match_substring_regex(texts, _PLAIN_PII_PREFILTER)
        obfuscated_mask = pc.match_substring_regex(texts, OBFUSCATION_PREFILTER)
        for i in pc.indices_nonzero(pc.or_(plain_mask, obfuscated_mask)).to_pylist():
            text = texts[i].as_py()
            spans[i] = find_pii_spans(
                text, transducers if obfuscated_mask[i].as_py() else ()
            )
            if redact and spans[i]:
                redacted[i] = _redact_spans(text, spans[i])
        columns = [
            pa.array(spans, pa.list_(_SPAN_TYPE)),
            pa.array(redacted, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "redacted"])

    span_schema = "struct<kind string, start int, `end` int, disguised boolean>"
    return map_texts(
        sanitize_text(), scan_batch, f"spans array<{span_schema}>, redacted string"
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{pii_type.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect(text: str) -> dict[str, list[tuple[int, int]]]:
    """Return the leftmost non-overlapping matches per PII type, dropping any invalid ones."""
    return {
        "email": list(_find_emails(text)),
        "ip": [
            match.span() for match in _IP_PATTERN.finditer(text) if _is_ip(match[0])
        ],
        "card": [
            match.span() for match in _CARD_PATTERN.finditer(text) if _is_card(match[0])
        ],
        "phone": [
            match.span()
            for match in _PHONE_PATTERN.finditer(text)
            if _is_phone(match[0])
        ],
    }


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each "@"; a forward search would be quadratic."""
    last_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _MAILBOX_CHARACTERS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = [
        int(character) for character in reversed(candidate) if character.isdigit()
    ]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 9 <= sum(map(str.isdigit, candidate)) <= 15
