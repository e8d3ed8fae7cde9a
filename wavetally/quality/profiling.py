"""Data profiling for raw records, to preview how a load would handle them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.ingest.field_rules import (
    IGNORED_FIELDS,
    get_validation_error,
    is_coerced_to_zero,
)
from wavetally.schema import RAW_FIELDS


def profile_fields(records_df: DataFrame) -> DataFrame:
    """Profile all 26 fields: completeness, cardinality, and values a load would zero or reject.

    Values are counted first, so each rule runs once per distinct value instead of once per record.
    """
    field, text = F.col("field"), F.col("text")
    value_counts_df = (
        records_df.unpivot([], list(RAW_FIELDS), "field", "text")
        .groupBy("field", "text")
        .count()
    )
    is_populated = F.coalesce(text != "", F.lit(False))
    is_ingested = ~field.isin(*IGNORED_FIELDS)

    def count_occurrences(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    profile_df = value_counts_df.groupBy("field").agg(
        count_occurrences(~is_populated).alias("empty_values"),
        count_occurrences(is_populated).alias("filled_values"),
        F.count_if(is_populated).alias("distinct_values"),
        F.max(F.when(is_populated, F.length(text))).alias("max_length"),
        count_occurrences(
            is_ingested & get_validation_error(field, text).isNotNull()
        ).alias("faults"),
        count_occurrences(is_ingested & is_coerced_to_zero(field, text)).alias(
            "zeroed"
        ),
    )
    # Join from the full field list so that all 26 appear even when the input is empty.
    fields_df = records_df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(RAW_FIELDS))).alias("field")
    )
    count_columns = [
        name for name in profile_df.columns if name not in ("field", "max_length")
    ]
    return fields_df.join(profile_df, "field", "left").fillna(0, count_columns)
