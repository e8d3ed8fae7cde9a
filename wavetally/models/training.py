"""Shared helpers for supervised models: train/test split, features, fitting and evaluation."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_SPLIT_MODULUS = 5
# Number of feature hashing buckets. Hashing bounds the model size without dropping any category.
CATEGORY_WEIGHTS = 2**17
TYPICAL_MAGNITUDE = 7

_log = logging.getLogger(__name__)


class Predictions(NamedTuple):
    """A model's predictions for all rows and its metrics on the test set."""

    rows: DataFrame
    quality: dict[str, float | None]


def role(label_col: str, id_col: str) -> Column:
    """Assign 'unlabelled', 'test' or 'train'. Splitting by id keeps roles stable across runs."""
    unlabelled = F.when(F.col(label_col).isNull(), "unlabelled")
    return unlabelled.when(F.col(id_col) % TEST_SPLIT_MODULUS == 0, "test").otherwise(
        "train"
    )


def filter_by_role(df: DataFrame, role_name: str) -> DataFrame:
    return df.filter(F.col("role") == role_name)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to [low, high] so that outliers can't dominate a fit. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def relative_magnitude() -> Column:
    return clip(F.col("earthquake_magnitude") - TYPICAL_MAGNITUDE, -3, 3)


def feature_columns(
    numeric_cols: Sequence[Column], categorical_cols: Sequence[str]
) -> list[Column]:
    """Build the ``numbers`` and ``categories`` feature columns that ``fit_linear`` expects.

    Numeric nulls are imputed with 0 and paired with a missing-value indicator, so the model can
    learn from missingness.
    """
    imputed = (F.coalesce(col, F.lit(0)).cast("double") for col in numeric_cols)
    null_flags = (col.isNull().cast("double") for col in numeric_cols)
    tokens = (F.concat_ws("=", F.lit(name), name) for name in categorical_cols)
    return [
        F.array(*imputed, *null_flags).alias("numbers"),
        F.array(*tokens).alias("categories"),
    ]


def fit_linear(examples: DataFrame, estimator: Estimator) -> DataFrame:
    """Fit ``estimator`` to ``label`` on the training set only, then score all rows."""
    examples = examples.withColumn("numbers", array_to_vector(F.col("numbers")))
    encoder = HashingTF(
        numFeatures=CATEGORY_WEIGHTS, inputCol="categories", outputCol="indicators"
    )
    assembler = VectorAssembler(
        inputCols=["numbers", "indicators"], outputCol="features"
    )
    pipeline = Pipeline(stages=[encoder, assembler, estimator])
    return pipeline.fit(filter_by_role(examples, "train")).transform(examples)


def evaluate_on_test_set(
    df: DataFrame, metric_exprs: Mapping[str, Column]
) -> dict[str, float | None]:
    """Return the test set's row count and the value of each aggregate in ``metric_exprs``."""
    aggregates = (expr.alias(name) for name, expr in metric_exprs.items())
    metrics_df = filter_by_role(df, "test").agg(
        F.count("*").alias("test_rows"), *aggregates
    )
    return metrics_df.first().asDict()


def report_predictions(
    model_name: str, df: DataFrame, metrics: dict[str, float | None]
) -> Predictions:
    _log.info("Quality of the %s model on its test rows: %s", model_name, metrics)
    return Predictions(df, metrics)
