"""Top-k rankings, overall and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(measure: str, item_col: str) -> list[Column]:
    """Return the ranking order: measure descending (nulls last), then item (nulls first)."""
    return [F.desc_nulls_last(measure), F.asc_nulls_first(item_col)]


def top_k(df: DataFrame, item_col: str, measure: str, k: int) -> DataFrame:
    """Return the top ``k`` items by measure. Each task keeps ``k`` rows, avoiding a full sort."""
    return (
        df.select(item_col, measure).orderBy(*ranking_order(measure, item_col)).limit(k)
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based ``position``.

    Spark pushes the filter down as a limit before the shuffle, so each task emits at most ``k``
    rows even for a skewed group.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def top_as_columns(
    df: DataFrame,
    group_col: str,
    item_col: str,
    measure: str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Pivot each group's top items into one row with columns ``output_cols``, padded with nulls.

    Conditional aggregates reuse the ranking's shuffle, whereas ``pivot`` would add two more.
    """
    ranked_df = top_per_group(
        df, [group_col], ranking_order(measure, item_col), len(output_cols)
    )
    agg_exprs = (
        F.max(F.when(F.col("position") == position, F.col(item_col))).alias(name)
        for position, name in enumerate(output_cols, start=1)
    )
    return ranked_df.groupBy(group_col).agg(*agg_exprs)
