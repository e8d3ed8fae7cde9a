"""Quality rules that measure how far a document deviates from its language's baseline.

Each document gets two histograms, of character classes and of its language's most common words, and
each is compared with the language's baseline by Jensen-Shannon distance. Baselines are computed over
the whole corpus. Only built-in Spark functions are used, and no document text is shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavetally.llm.frames import let, sanitize_text, written
from wavetally.operators.joins import join_many_to_one

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
# Lowercase and uncased letters in any script, plus combining marks.
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Uppercase letters, digits, ordinary prose punctuation, and symbols. Whitespace, plain letters and
# all other characters form three more classes.
_MARKED_CLASSES = (r"\p{Lu}", r"\p{N}", ".,;:'\"()\\-‘-‟、。，", _SYMBOLS)
_CLASS_COUNT = len(_MARKED_CLASSES) + 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet."""

    # Base rules: a minimum word count, and a cap on the percentage of words in repeated n-grams.
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    # Common words are stop words: the short words with the highest document frequency.
    common_words: int = 16
    common_word_chars: int = 5
    # Distances range from 0 to 1. Shorter texts get extra tolerance for sampling noise.
    max_char_distance: float = 0.15
    max_word_distance: float = 0.22
    # Minimum sample sizes: a distance check is skipped if its histogram or baseline is smaller.
    min_histogram_chars: int = 100
    min_histogram_words: int = 50
    min_reference_docs: int = 10


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Words are split on ASCII whitespace. The result has ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words in n-grams that occur more than once in the text;
    - ``base_failed``, and ``kept``, true if the document passes the base rules and distance checks;
    - ``char_distance`` and ``word_distance``, null where a minimum sample size is not met.

    Null and empty texts have no words and fail the base rules; long texts are not truncated. Rows
    without a language share one character baseline and have no word baseline. A distance equal to
    its threshold passes, and word frequency ties are broken by code point. Duplicate rows are
    preserved in the output but count once in a baseline. Other columns are ignored.
    """
    return _evaluate_rules(docs, rules)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, with all their columns."""
    return (
        _evaluate_rules(docs, rules, row=F.struct("*")).filter("kept").select("row.*")
    )


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the distance, from 0 to 1, between two probability arrays that each sum to 1."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (prob + other_prob))
        ).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: (kl_term(x, y) + kl_term(y, x)) / 2)
    return F.sqrt(F.abs(_array_sum(terms)))


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules, **passthrough: Column
) -> DataFrame:
    """Compute the ``assess_quality`` result, plus the ``passthrough`` columns of each row."""
    language = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    extra_columns = (column.alias(name) for name, column in passthrough.items())
    texts = docs.select(
        "doc_id", language, sanitize_text().alias("text"), *extra_columns
    )
    common_words = written(_find_common_words(texts, rules))
    profiles = written(
        _compute_text_profiles(_join_by_language(texts, common_words), rules)
    )
    baselines = written(_language_baselines(profiles, rules))

    def compute_distance(histogram: str, condition: Column) -> Column:
        observed = F.col(f"{histogram}_shares")
        baseline = F.col(f"usual_{histogram}_shares")
        return F.when(condition, jensen_shannon_distance(observed, baseline))

    def exceeds_threshold(distance_column: str, threshold: float, bins: int) -> Column:
        # Sampling noise alone gives n words over k bins a divergence of about k / (8 n ln 2).
        noise = F.try_divide(F.lit(bins / (8 * math.log(2))), "n_words")
        return F.coalesce(
            F.col(distance_column) > F.sqrt(threshold**2 + noise), F.lit(False)
        )

    can_score_words = (F.col("n_words") >= rules.min_histogram_words) & (
        F.col("lang") != ""
    )
    distances = {
        "char_distance": compute_distance(
            "char", F.col("n_chars") >= rules.min_histogram_chars
        ),
        "word_distance": compute_distance("word", can_score_words),
    }
    # Characters are correlated, as in a long number, so their noise is about three times as high.
    char_outlier = exceeds_threshold(
        "char_distance", rules.max_char_distance, 3 * _CLASS_COUNT
    )
    word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, rules.common_words + 1
    )
    passed = ~(F.col("base_failed") | char_outlier | word_outlier)
    scored = (
        _join_by_language(profiles, baselines)
        .withColumns(distances)
        .withColumn("kept", passed)
    )
    return scored.select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", *distances, *passthrough
    )


def _join_by_language(rows: DataFrame, language_lookup: DataFrame) -> DataFrame:
    return join_many_to_one(rows, language_lookup, ["lang"], "doc_id", "left")


def _find_common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each language's ``common`` words, selected by document frequency."""
    doc_freqs = (
        texts.select(
            "lang", F.explode(F.array_distinct(_split_on_whitespace())).alias("word")
        )
        .filter(F.length("word") <= rules.common_word_chars)
        .groupBy("lang", "word")
        .agg(F.count("*").alias("count"))
    )
    # Referencing the count blocks predicate pushdown, so the regex runs once per distinct word.
    is_plain = F.col("word").rlike(rf"\A[{_PLAIN_LETTERS}]+\z")
    doc_freqs = doc_freqs.filter(F.when(is_plain, F.col("count")) > 0)
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = doc_freqs.withColumn("rank", rank).filter(
        F.col("rank") <= rules.common_words
    )
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("common")
    )


def _compute_text_profiles(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Replace the ``text`` and ``common`` columns with each text's counts and two histograms."""
    passthrough_columns = texts.drop("text", "common").columns
    text = F.col("text")
    words = F.col("words")
    space = F.lit(" ")
    tokenized = texts.withColumns(
        {
            "words": F.array_remove(_split_on_whitespace(), ""),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
            ),
            # Stripping these removes most of a prose text, so other classes are cheap to count.
            "marks": F.regexp_replace(
                text, f"(?:[a-z ]++|[{_SPACE}{_PLAIN_LETTERS}])++", ""
            ),
        }
    )
    # Pad each word with its own spaces to count it by byte length, far faster than an array scan.
    tokenized = tokenized.withColumn(
        "padded", F.concat(space, F.concat_ws("  ", words), space)
    )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("marks", f"[^{char_class}]+", "")).cast(
            "bigint"
        )

    def count_common_word(index: int) -> Column:
        word = F.concat(space, F.get("common", index), space)
        removed_bytes = F.octet_length("padded") - F.octet_length(
            F.replace("padded", word)
        )
        return F.coalesce(removed_bytes / F.octet_length(word), F.lit(0))

    metrics = tokenized.select(
        *passthrough_columns,
        F.length(text).alias("n_chars"),
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
        count_chars(_SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("bigint")
        .alias("n_dup_lines"),
        _count_repeated_words(words, rules.repeat_window)
        .cast("bigint")
        .alias("n_repeat_words"),
        F.length("marks").alias("n_marks"),
        F.array(*map(count_chars, _MARKED_CLASSES)).alias("mark_counts"),
        F.array(*map(count_common_word, range(rules.common_words))).alias(
            "word_counts"
        ),
    )
    n_chars = F.col("n_chars")
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    space_and_letter_counts = F.array(
        n_chars - word_chars, word_chars - F.col("n_marks")
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return metrics.select(
        *passthrough_columns,
        "n_chars",
        *_COUNT_COLUMNS,
        ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
        _shares(F.concat(space_and_letter_counts, "mark_counts"), n_chars).alias(
            "char_shares"
        ),
        _shares(F.col("word_counts"), n_words).alias("word_shares"),
    )


def _split_on_whitespace() -> Column:
    """Split ``text`` into words; leading, trailing or repeated whitespace yields empty strings."""
    text = F.col("text")
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.split(text, " ")


def _count_repeated_words(words: Column, n: int) -> Column:
    """Count the ``words`` covered by an n-gram that occurs more than once.

    Hashing rules out nearly all n-grams. The remaining candidates are compared by their text.
    """

    def get_ngram(items: Column, start: Column) -> list[Column]:
        return [F.get(items, start + offset) for offset in range(n)]

    def hash_ngrams(hashes: Column) -> Column:
        start_hashes = F.slice(hashes, 1, F.greatest(F.size(hashes) - n + 1, F.lit(0)))
        return F.transform(
            start_hashes, lambda _, start: F.hash(*get_ngram(hashes, start))
        )

    def resolve_ngram(entry: Column) -> Column:
        start = F.pmod(entry, F.lit(2**32)).cast("int")
        text = F.concat_ws(" ", *get_ngram(words, start))
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(n))
        )
        return _array_sum(increments)

    def count_repeated(hashes: Column) -> Column:
        # Pack each hash and its n-gram's start into one bigint, which sorts faster than a struct.
        entries = F.transform(
            hashes, lambda hashed, start: hashed.cast("bigint") * 2**32 + start
        )
        candidates = _filter_duplicates_by_key(
            entries, lambda entry: F.shiftright(entry, 32)
        )
        repeated = _filter_duplicates_by_key(
            F.transform(candidates, resolve_ngram), lambda entry: entry["text"]
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates, let(F.sort_array(repeated["start"]), count_covered)
        ).otherwise(0)

    return let(
        let(F.transform(words, lambda word: F.hash(word)), hash_ngrams), count_repeated
    )


def _filter_duplicates_by_key(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` is duplicated. Entries must sort by that key first."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def same_key(entry: Column, index: Column) -> Column:
            return key(entry) == key(F.get(sorted_entries, index))

        return F.filter(
            sorted_entries, lambda x, i: same_key(x, i - 1) | same_key(x, i + 1)
        )

    return let(F.sort_array(entries), keep_duplicates)


def _language_baselines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-language baseline distributions from distinct profiles that pass the base rules.

    Character classes use the median because low-quality text skews the mean. Rounding lets the
    exact median run in bounded memory. Words use the mean, since any given word is absent from most
    short texts.
    """
    valid_profiles = profiles.filter(~F.col("base_failed")).select(
        "lang", "char_shares", "word_shares"
    )
    char_medians = [
        F.median(F.round(F.col("char_shares")[i], 3)) for i in range(_CLASS_COUNT)
    ]
    word_means = [F.avg(F.col("word_shares")[i]) for i in range(rules.common_words + 1)]
    baselines = (
        valid_profiles.distinct()
        .groupBy("lang")
        .agg(
            F.count("*").alias("docs"),
            F.array(*char_medians).alias("chars"),
            F.array(*word_means).alias("words"),
        )
        .filter(F.col("docs") >= rules.min_reference_docs)
    )
    normalized = F.transform(
        "chars", lambda share: F.try_divide(share, _array_sum(F.col("chars")))
    )
    return baselines.select(
        "lang",
        normalized.alias("usual_char_shares"),
        F.col("words").alias("usual_word_shares"),
    )


def _shares(counts: Column, total: Column) -> Column:
    """Convert counts to proportions of ``total``, appending a bin for the remainder."""

    def normalize(counts: Column, total: Column) -> Column:
        all_counts = F.concat(
            counts.cast("array<double>"), F.array(total - _array_sum(counts))
        )
        return F.transform(all_counts, lambda count: F.try_divide(count, total))

    return let(
        total, lambda total: let(counts, lambda counts: normalize(counts, total))
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, number: total + number)
