"""Test plain PII spans against reference regexes, and obfuscated spans against the source text.

All addresses and numbers in this module are synthetic.
"""

import random
import re

from tests.llm.support import (
    create_documents_df,
    sha256,
    sort_rows,
    with_conflicting_columns,
)
from wavetally.llm import jobs
from wavetally.llm.deobfuscation import build_standard_transducers
from wavetally.llm.personal_data import (
    PII_TYPES,
    find_personal_data,
    redact_personal_data,
    find_pii_spans,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_CASES = [
    ("email", "kim [at] example [dot] com"),
    ("email", "kim(at)example.org"),
    ("email", "kim dot lee at mail dot example dot com"),
    ("email", "KIM AT EXAMPLE DOT NET"),
    ("email", "kim.lee at example.com"),
    ("email", "kim @ example . com"),
    ("email", "k\N{CYRILLIC SMALL LETTER A}i@ex\N{CYRILLIC SMALL LETTER A}mple.com"),
    ("email", "kim＠example．com"),
    ("email", "kim@\N{ZERO WIDTH SPACE}example.com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "four one one one 1111 1111 111 one"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "+1 two oh two five five five oh one four three"),
    ("phone", "+1 2O2 555 Ol43"),
    ("phone", "+49 drei null fünf fünf fünf 0143"),
]
CLEAN_TEXTS = [
    "Sold at example.com and at the dot on the map.",
    "We met at noon. It was one of two or three points.",
    "Version 1.2.3 of 2024, page 300.400.500.600, order 4111111111111112.",
    "Oh, I sold 10l of oil at 7 o'clock.",
    "Le point de vue: un point de plus. Это просто текст.",
]


def brute_force_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        passes_luhn = (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            % 10
            == 0
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and passes_luhn
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in PII_TYPES
        for match in re.finditer(PATTERNS[kind], text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_documents(spark, data_dir, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = brute_force_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PII_TYPES)
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert sort_rows(jobs.personal_data_spans(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_random_texts_match_reference_spans_without_prefilter_misses(spark):
    rng = random.Random(5)
    transducers = build_standard_transducers()
    plain_parts = "a|@|@b.c|.|1|1.2|.25|0|-| |+1|(|4111|555-01|é".split("|")
    spelled_out_parts = "a| at | dot |com|.|[at]|one |un|_at_|plus | . |x.y".split("|")
    ambiguous_parts = "a|a.b| |@|b.com| at |-at-|plus|+|55501|4111|one|.|O|l".split("|")
    texts = [
        "".join(rng.choices(parts, k=14))
        for parts in (plain_parts, spelled_out_parts)
        for _ in range(4000)
    ]
    texts += ["".join(rng.choices(ambiguous_parts, k=7)) for _ in range(8000)]
    for row in find_personal_data(create_documents_df(spark, texts)).collect():
        assert [
            span[:3] for span in row.spans if not span.disguised
        ] == brute_force_spans(row.text)
        assert row.spans == find_pii_spans(row.text, transducers)


def test_obfuscated_spans_have_exact_source_offsets(spark):
    prefix = "🙂 Caf\N{SOFT HYPHEN}é two three (dot) x: "
    texts = [f"{prefix}{source}; bye" for _, source in OBFUSCATED_CASES]
    rows = (
        find_personal_data(create_documents_df(spark, texts + CLEAN_TEXTS))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        [(s.kind, row.text[s.start : s.end]) for s in row.spans if s.disguised]
        for row in rows
    ]
    assert actual == [[case] for case in OBFUSCATED_CASES] + [[]] * len(CLEAN_TEXTS)


def test_redaction_edge_cases(spark):
    parts = ("a", "7", "one ", "a.", " at b", "a dot ", " ", "-at-a", " Ol")
    repetitive_text = " ".join(part * 50_000 for part in parts)
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "Mail kim [at] example [dot] com.", "Mail <EMAIL>."),
        (3, "+1 202 555 0143 or 192.0.2.1", "<PHONE> or <IP>"),
        (3, "+1 202 555 0143 or 192.0.2.1", "<PHONE> or <IP>"),
        (4, "4111111111111111@192.0.2.1!", "<EMAIL>!"),
        (5, f"{repetitive_text} kim@example.com", f"{repetitive_text} <EMAIL>"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    result = redact_personal_data(docs_df)
    assert result.columns == docs_df.columns
    assert sort_rows(result.select("doc_id", "text").collect()) == sort_rows(
        c[::2] for c in cases
    )


def test_empty_table(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
