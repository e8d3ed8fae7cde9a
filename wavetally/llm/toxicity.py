"""Document toxicity scoring using ordinal regression on bag-of-words features.

Spark selects informative terms and featurizes a bounded sample of labelled documents. The model is
fitted on that small matrix in NumPy. Documents are scored with built-in Spark expressions.
"""

import json
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from operator import mul

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.llm.frames import let, sanitize_text, written
from wavetally.llm.ordinal_regression import SparseFeatureMatrix, fit_cumulative_link

# A term is selected as a feature if it occurs in enough examples and their mean grade is at least
# this many standard errors from the overall mean.
MIN_TERM_DOCS = 2
MIN_TERM_EVIDENCE = 4.0


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ascending ``grades``, their ``thresholds`` and shared term ``weights``."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: dict[str, float]
    cutoff: float = 0.5

    def score(self, docs: DataFrame) -> DataFrame:
        """Add prediction columns for each full ``text``:

        - ``expected_severity``, the mean grade under the predicted distribution;
        - ``severity``, the median grade, taking the lower one on an exact tie;
        - ``toxic_probability``, P(grade > 0), and ``toxic``, whether it exceeds ``cutoff``;
        - ``grade_probabilities``, in the order of ``grades``.

        Null and empty texts have no words, and each word counts once regardless of text length.
        Duplicate rows are preserved. Existing columns with these names are replaced, and all others
        pass through.
        """

        def to_cumulative_probs(score: Column) -> Column:
            probs = (
                1 / (1 + F.exp(threshold - score)) for threshold in self.thresholds
            )
            return F.array(F.lit(1.0), *probs, F.lit(0.0))

        # at_least[k] is the probability of the k-th grade or higher.
        cumulative = let(self._sum(), to_cumulative_probs).alias("at_least")
        rows = docs.select(F.struct("*").alias("row"), cumulative)
        cumulative_probs = [F.col("at_least")[k] for k in range(len(self.grades) + 1)]
        grade_probs = [
            current - higher for current, higher in pairwise(cumulative_probs)
        ]
        median_rank = F.size(F.filter("at_least", lambda prob: prob > 0.5))
        toxic_prob = cumulative_probs[sum(grade <= 0 for grade in self.grades)]
        row = (
            F.col("row")
            .withField("expected_severity", sum(map(mul, grade_probs, self.grades)))
            .withField("severity", F.element_at(F.lit(list(self.grades)), median_rank))
            .withField("toxic_probability", toxic_prob)
            .withField("toxic", toxic_prob > self.cutoff)
            .withField("grade_probabilities", F.array(*grade_probs))
        )
        return rows.select(row.alias("row")).select("row.*")

    def _sum(self) -> Column:
        weights = _lookup_word_values(_distinct_words(), self.weights, "double")
        return F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight)


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    flag_levels: int = 1,
    max_examples: int = 50_000,
    ridge: float = 0.1,
) -> SeverityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``grade``).

    Grades are integers, with 0 for non-toxic text. Binary 0/1 labels can be expanded into
    ``flag_levels`` grades: an initial fit scores the positive examples, which are then binned by
    quantile into grades starting at 1. The model's cutoff is the fraction of toxic examples, to
    account for class imbalance.

    At most ``max_examples`` labelled rows are sampled by a hash of their id. Only their ids and
    informative terms are broadcast or collected, and every such term gets a weight. Labels
    containing nulls are ignored. Examples are deduplicated by id and by text, keeping the highest
    grade. With no examples, the model predicts grade 0 for every text.
    """
    doc_grades = labels.select("doc_id", F.col("grade").cast("int")).dropna()
    doc_grades = doc_grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sampled_labels = doc_grades.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sample = written(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("grade").alias("grade"))
        .select("doc_id", "grade", _distinct_words().alias("terms"))
    )
    count, mean, stddev = sample.agg(
        F.count("*"), F.avg("grade"), F.stddev_pop("grade")
    ).first()
    if not stddev:
        return SeverityModel((round(mean or 0),), (), {})

    terms = _select_informative_terms(sample, mean, stddev)
    features = _lookup_word_values(
        F.col("terms"), {term: i for i, term in enumerate(terms)}, "int"
    )
    feature_table = sample.withColumn("terms", features).toArrow().sort_by("doc_id")
    feature_matrix = SparseFeatureMatrix(
        rows=pc.list_parent_indices(feature_table["terms"].combine_chunks()).to_numpy(),
        features=pc.list_flatten(feature_table["terms"]).to_numpy(),
        shape=(count, len(terms)),
    )
    grades, ranks = np.unique(feature_table["grade"].to_numpy(), return_inverse=True)
    weights, thresholds = fit_cumulative_link(feature_matrix, ranks, ridge)
    if flag_levels > 1 and grades.tolist() == [0, 1]:
        scores = feature_matrix.scores(weights)
        bin_edges = np.quantile(
            scores[ranks == 1], np.arange(1, flag_levels) / flag_levels
        )
        levels = ranks * (1 + np.searchsorted(bin_edges, scores))
        grades, ranks = np.unique(levels, return_inverse=True)
        weights, thresholds = fit_cumulative_link(feature_matrix, ranks, ridge)
    return SeverityModel(
        grades=tuple(grades.tolist()),
        thresholds=tuple(thresholds.tolist()),
        weights=dict(zip(terms, weights.tolist())),
        cutoff=float(np.mean(grades[ranks] > 0)) if terms else 0.5,
    )


def _select_informative_terms(
    sample: DataFrame, mean: float, stddev: float
) -> list[str]:
    by_term = sample.select("grade", F.explode("terms").alias("term")).groupBy("term")
    z_score = F.abs(F.avg("grade") - mean) * F.sqrt(F.count("*")) / stddev
    term_stats = by_term.agg(
        F.count("*").alias("docs"), F.round(z_score, 6).alias("evidence")
    )
    informative = term_stats.filter(
        f"docs >= {MIN_TERM_DOCS} and evidence >= {MIN_TERM_EVIDENCE}"
    )
    return sorted(row.term for row in informative.select("term").collect())


def _distinct_words() -> Column:
    """Extract the distinct lowercased alphanumeric words from ``text``."""
    word_pattern = F.lit(r"(?:[a-z]++|[\p{L}\p{M}\p{N}])++")
    return F.array_distinct(
        F.regexp_extract_all(F.lower(sanitize_text()), word_pattern, 0)
    )


def _lookup_word_values(
    words: Column, values: Mapping[str, float], value_type: str
) -> Column:
    """Look up each word in ``values``, dropping words that are not found.

    Spark map lookups are linear scans, so this builds a hash table: a constant array of small maps.
    """
    buckets = [{} for _ in range(2 * len(values) + 1)]
    for term, value in values.items():
        buckets[zlib.crc32(term.encode()) % len(buckets)][term] = value
    table = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string, {value_type}>>")
    word_values = F.transform(
        words, lambda word: table[(F.crc32(word) % len(buckets)).cast("int")][word]
    )
    return F.array_compact(word_values)
