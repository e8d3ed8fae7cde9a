"""Base metrics: the counts, sums and maxima that every report is built from.

Metrics at any grain roll up to a coarser one, so the same columns describe a tsunami, an event, a
country or a day. Averages are carried as a sum and a count until the final step. A metric with no
underlying data is null, never 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog

IMPACT_COUNTS = (
    "total_deaths",
    "total_missing",
    "total_injuries",
    "total_houses_destroyed",
    "total_houses_damaged",
)
METRIC_COLUMNS = {
    "events": "bigint",
    "tsunamis": "bigint",
    "damages": "bigint",
    "heights": "bigint",
    "height_sum": "double",
    "max_height": "double",
    "costs": "bigint",
    "total_damage": "double",
    "max_deaths": "int",
} | dict.fromkeys(IMPACT_COUNTS, "bigint")

# Row-level metric expressions for each table.
_EVENT_METRIC_EXPRS = ("1L as events",)
_TSUNAMI_METRIC_EXPRS = (
    "1L as tsunamis",
    "bigint(max_water_height is not null) as heights",
    "max_water_height as height_sum",
    "max_water_height as max_height",
)
_DAMAGE_METRIC_EXPRS = (
    "1L as damages",
    "bigint(total_damage is not null) as costs",
    "total_damage",
    "total_deaths as max_deaths",
    *IMPACT_COUNTS,
)


def compute_damage_metrics(damages: DataFrame) -> DataFrame:
    """Aggregate damage metrics by ``tsunami_id``."""
    return aggregate_metrics(
        damages.selectExpr("tsunami_id", *_DAMAGE_METRIC_EXPRS), "tsunami_id"
    )


def compute_event_metrics(catalog: Catalog) -> DataFrame:
    """Return one row per event, with the metrics of its tsunamis and their damage rows.

    Child rows are pre-aggregated by join key before each join. This needs no extra shuffle, avoids
    double-counting parents, and reduces even a heavily skewed key to one row per task.
    Catalyst prunes any metrics, and entire joins, that the caller doesn't use.
    """
    tsunamis = catalog.tsunamis.selectExpr(
        "id as tsunami_id", "event_id as id", "max_water_height"
    )
    # Tsunami metrics all derive from the height, so compute them after the join to shuffle less.
    with_damage = tsunamis.join(
        compute_damage_metrics(catalog.damages), "tsunami_id", "left"
    )
    per_event = aggregate_metrics(
        with_damage.selectExpr(*_TSUNAMI_METRIC_EXPRS, "*"), "id"
    )
    return catalog.events.selectExpr("*", *_EVENT_METRIC_EXPRS).join(
        per_event, "id", "left"
    )


def compute_record_metrics(cleaned: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute metrics for cleaned records, counting each as one event, tsunami and damage row."""
    return cleaned.selectExpr(
        *extra_cols, *_EVENT_METRIC_EXPRS, *_TSUNAMI_METRIC_EXPRS, *_DAMAGE_METRIC_EXPRS
    )


def aggregate_metrics(metrics: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and aggregate the metric columns."""
    return metrics.groupBy(*keys).agg(*build_metric_aggregates(metrics))


def build_metric_aggregates(metrics: DataFrame) -> list[Column]:
    """Build an aggregate expression for each metric column in the DataFrame."""
    return [
        F.expr(f"{'max' if name.startswith('max_') else 'sum'}({name}) as {name}")
        for name in metrics.columns
        if name in METRIC_COLUMNS
    ]


def avg_height() -> Column:
    return F.try_divide("height_sum", "heights").alias("avg_height")


def avg_damage() -> Column:
    return F.try_divide("total_damage", "costs").alias("damage_avg")


def country_measures() -> list[str | Column]:
    """Return the metric columns shown in the per-country reports."""
    sum_cols = ["total_deaths", "total_houses_destroyed", "total_houses_damaged"]
    return [*sum_cols, avg_damage(), avg_height()]
