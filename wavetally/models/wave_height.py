"""Predict wave height from earthquake magnitude, cause and country."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog, join_tsunamis_with_events
from wavetally.models import training
from wavetally.storage.scratch import materialize

# Bound on log predictions that keeps exp() a finite, positive double.
_LOG_LIMIT = 700


def predict_heights(catalog: Catalog) -> training.Predictions:
    """Predict the wave height of every linked tsunami, whether or not it was measured.

    Heights span orders of magnitude, so this fits a ridge regression on log height. If the
    training set is empty, every prediction defaults to one metre.
    """
    height = F.when(F.col("max_water_height") > 0, F.col("max_water_height"))
    examples = materialize(
        join_tsunamis_with_events(catalog)
        .withColumn("height", height)
        .select(
            "tsunami_id",
            training.role("height", "tsunami_id").alias("role"),
            "height",
            F.log("height").alias("label"),
            *training.feature_columns(
                [training.relative_magnitude()], ["cause_code", "country"]
            ),
        )
    )
    mean, stddev = (
        training.filter_by_role(examples, "train")
        .agg(F.avg("label"), F.std("label"))
        .first()
    )
    baseline = F.lit(mean or 0.0)
    if stddev:
        estimator = LinearRegression(regParam=0.01, solver="l-bfgs", tol=1e-4)
        scored = training.fit_linear(examples, estimator)
    else:
        scored = examples.withColumn("prediction", baseline)

    predicted_height = F.exp(
        training.clip(F.col("prediction"), -_LOG_LIMIT, _LOG_LIMIT)
    )
    predictions = materialize(
        scored.select(
            "tsunami_id", "role", "height", predicted_height.alias("predicted_height")
        )
    )
    errors = {
        "log_rmse": F.log("predicted_height") - F.log("height"),
        "baseline_log_rmse": baseline - F.log("height"),
    }
    metrics = {name: F.sqrt(F.avg(error * error)) for name, error in errors.items()}
    return training.report_predictions(
        "wave height", predictions, training.evaluate_on_test_set(predictions, metrics)
    )
