"""Outlier detection that ranks stored records by the likelihood of a data entry or unit error.

A tsunami's measurements are correlated on a log scale. Their means and correlations are estimated
from the whole catalog. Each measurement is then predicted from the others in the same record, and
the record's score is its largest absolute standardized residual. For example, a 30 m wave is normal
after a major earthquake, but an outlier when the other measurements indicate a small event.

Matrix operations run on Arrow batches. The UDFs are nested so that they are serialized by value
and executors don't need this package installed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog
from wavetally.operators.joins import join_many_to_one
from wavetally.operators.numbering import running_total
from wavetally.schema import to_ddl
from wavetally.storage.scratch import materialize

# Magnitudes are already logarithmic. Other measurements are transformed to ln(value + offset),
# where the offset is roughly the smallest value reported in practice.
MAGNITUDES = ("earthquake_magnitude", "iida_magnitude", "intensity")
LOG_OFFSETS = {
    "max_water_height": 0.1,
    "runups_num": 1.0,
    "total_deaths": 1.0,
    "total_missing": 1.0,
    "total_injuries": 1.0,
    "total_damage": 0.01,
    "total_houses_destroyed": 1.0,
    "total_houses_damaged": 1.0,
}
FIELDS = [*MAGNITUDES, *LOG_OFFSETS]

# Scaled values beyond this limit are implausible; they are scored but excluded from fitting.
_PLAUSIBLE_LIMIT = 15
# Scaled value assigned to a negative height, count or cost, far outside the valid range.
_INVALID_SENTINEL = -100.0
_MIN_SPREAD = 0.1
_MIN_EIGENVALUE = 0.05
_CONTEXT_COLUMNS = [
    "tsunami_id",
    "damage_id",
    "event_id",
    "year",
    "country",
    "location",
]


def rank_suspects(catalog: Catalog) -> DataFrame:
    """Rank all records with at least one measurement; ``review_rank`` 1 is the most anomalous.

    A record is a damage row joined to its tsunami; unmatched rows on either side are retained.
    ``field`` names the most anomalous measurement, ``value`` is its stored value and ``expected``
    is the value predicted from the other measurements. Negative heights, counts and costs are
    invalid and rank first.
    """
    scaled_cols = [_scale_measure(name) for name in FIELDS]
    records = (
        materialize(_join_records(catalog).select(*_CONTEXT_COLUMNS, *FIELDS))
        .filter(F.coalesce(*scaled_cols).isNotNull())
        .withColumn("scaled", F.array(*scaled_cols))
    )

    offset = F.get(F.lit([LOG_OFFSETS.get(name) for name in FIELDS]), "worst")
    unscaled = F.greatest(F.exp("expected") - offset, F.lit(0.0))
    scored = _score_outliers(records, *_estimate_mean_and_covariance(records)).select(
        *_CONTEXT_COLUMNS,
        "score",
        F.get(F.lit(FIELDS), "worst").alias("field"),
        F.get(F.array(*FIELDS), "worst").alias("value"),
        F.when(offset.isNull(), F.col("expected"))
        .otherwise(unscaled)
        .alias("expected"),
    )
    order_by = [F.desc("score"), F.asc("tsunami_id"), F.asc("damage_id")]
    ranked = running_total(materialize(scored), order_by, F.lit(1), "review_rank")
    return ranked.select("review_rank", *scored.columns)


def _join_records(catalog: Catalog) -> DataFrame:
    """Return the full outer join of damages and tsunamis, left-joined to their events."""
    events, tsunamis, damages = (
        df.withColumnRenamed("id", key)
        for df, key in zip(
            catalog, ("event_id", "tsunami_id", "damage_id"), strict=True
        )
    )
    tsunamis = materialize(
        join_many_to_one(tsunamis, events, ["event_id"], "tsunami_id", "left")
    )
    without_damage = tsunamis.join(
        damages.select("tsunami_id").distinct(), "tsunami_id", "left_anti"
    )
    with_damage = join_many_to_one(
        damages, tsunamis, ["tsunami_id"], "damage_id", "left"
    )
    return with_damage.unionByName(without_damage, allowMissingColumns=True)


def _scale_measure(name: str) -> Column:
    value = F.col(name)
    if name in MAGNITUDES:
        return value
    return F.when(value < 0, _INVALID_SENTINEL).otherwise(
        F.log(value + LOG_OFFSETS[name])
    )


def _estimate_mean_and_covariance(records: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean vector and covariance matrix of the scaled measurements."""
    counts, *sums = _pairwise_sums(records)
    means, mean_squares, mean_products = (total / counts.clip(1) for total in sums)
    stddevs = np.sqrt((mean_squares - means**2).clip(_MIN_SPREAD**2))
    correlations = (mean_products - means * means.T) / (stddevs * stddevs.T)
    np.fill_diagonal(correlations, 1)

    # Pairwise estimates use different rows, so clip eigenvalues to ensure positive definiteness.
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    correlations = eigenvectors * eigenvalues.clip(_MIN_EIGENVALUE) @ eigenvectors.T
    return means.diagonal(), correlations * np.outer(
        stddevs.diagonal(), stddevs.diagonal()
    )


def _pairwise_sums(records: DataFrame) -> np.ndarray:
    """Sum 1, x, x**2 and x*y for each measurement pair (x, y) over rows where both are valid."""
    shape = (4, len(FIELDS), len(FIELDS))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            scaled = np.asarray(batch["scaled"].flatten()).reshape(-1, len(FIELDS))
            valid_mask = (np.abs(scaled) < _PLAUSIBLE_LIMIT).astype(float)
            x = np.where(valid_mask, scaled, 0)
            sums += [
                valid_mask.T @ valid_mask,
                x.T @ valid_mask,
                (x * x).T @ valid_mask,
                x.T @ x,
            ]
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    partial_sums = records.select("scaled").mapInArrow(
        sum_partition, "cell bigint, total double"
    )
    totals = np.zeros(shape)
    for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
        totals.flat[flat_index] = total
    return totals


def _score_outliers(
    records: DataFrame, means: np.ndarray, covariance: np.ndarray
) -> DataFrame:
    """Add each record's ``score``, most anomalous field index (``worst``) and ``expected`` value.

    Given the precision (inverse covariance) matrix P of the observed measurements, measurement i
    has residual (P @ deviations)[i] / P[i, i] and conditional variance 1 / P[i, i].
    """
    num_fields = len(FIELDS)
    field_bits = 1 << np.arange(num_fields)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subsets = (np.arange(2**num_fields)[:, None] & field_bits) > 0
        both_observed = subsets[:, :, None] & subsets[:, None, :]
        precisions = np.linalg.inv(
            np.where(both_observed, covariance, np.eye(num_fields))
        )
        for batch in batches:
            scaled = np.asarray(batch["scaled"].flatten()).reshape(-1, num_fields)
            observed = ~np.isnan(scaled)
            precision = precisions[observed @ field_bits]
            diagonal = np.einsum("rii->ri", precision)
            residuals = (
                np.einsum("rij,rj->ri", precision, np.nan_to_num(scaled - means))
                / diagonal
            )
            z_scores = np.where(observed, np.abs(residuals) * np.sqrt(diagonal), -1)
            worst = (np.arange(len(scaled)), z_scores.argmax(axis=1))
            outputs = {
                "score": z_scores[worst],
                "worst": worst[1],
                "expected": (scaled - residuals)[worst],
            }
            yield pa.record_batch(
                {name: batch[name] for name in (*_CONTEXT_COLUMNS, *FIELDS)} | outputs
            )

    base_ddl = to_ddl(dict(records.select(*_CONTEXT_COLUMNS, *FIELDS).dtypes))
    scored = records.mapInArrow(
        score_partition, f"{base_ddl}, score double, worst bigint, expected double"
    )
    return scored.withColumn("worst", F.col("worst").cast("int"))
