"""Predict the probability that a tsunami is deadly from its physical measurements and location."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.analytics.catalog import Catalog, join_tsunamis_with_events
from wavetally.analytics.figures import compute_damage_metrics
from wavetally.models import training
from wavetally.storage.scratch import materialize


def predict_deadliness(catalog: Catalog) -> training.Predictions:
    """Score every linked tsunami with logistic regression, even if its death toll is unknown.

    The ``deadly`` label comes from the maximum death toll in the tsunami's damage rows; a negative
    toll is treated as unknown. If the training set doesn't contain both classes, every row gets
    the Laplace-smoothed positive rate of the training set.
    """
    death_tolls = compute_damage_metrics(catalog.damages).select(
        "tsunami_id", "max_deaths"
    )
    examples = materialize(
        join_tsunamis_with_events(catalog)
        .join(death_tolls, "tsunami_id", "left")
        .withColumn("deadly", F.when(F.col("max_deaths") >= 0, F.col("max_deaths") > 0))
        .select(
            "tsunami_id",
            training.role("deadly", "tsunami_id").alias("role"),
            "deadly",
            F.col("deadly").cast("double").alias("label"),
            *training.feature_columns(_physical_features(), ["cause_code", "country"]),
        )
    )
    train_df = training.filter_by_role(examples, "train")
    deadly_count, train_count = train_df.agg(F.count_if("deadly"), F.count("*")).first()
    if 0 < deadly_count < train_count:
        scored = training.fit_linear(
            examples, LogisticRegression(regParam=0.01, tol=1e-4)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        scored = examples
        probability = F.lit((deadly_count + 1) / (train_count + 2))

    predictions = materialize(
        scored.select("tsunami_id", "role", "deadly", probability.alias("probability"))
    )
    return training.report_predictions(
        "deadliness", predictions, _compute_metrics(predictions)
    )


def _physical_features() -> list[Column]:
    features = (
        F.log("max_water_height"),
        F.col("iida_magnitude"),
        F.col("intensity"),
        F.log1p("runups_num"),
        F.log1p("deposits_num"),
    )
    return [
        training.relative_magnitude(),
        *(training.clip(value, -8, 8) for value in features),
    ]


def _compute_metrics(predictions: DataFrame) -> dict[str, float | None]:
    predictions = predictions.withColumn("label", F.col("deadly").cast("double"))
    metric_exprs = {
        "deadly_share": F.avg("label"),
        "mean_probability": F.avg("probability"),
    }
    metrics = training.evaluate_on_test_set(predictions, metric_exprs) | {
        "area_under_roc": None
    }
    if metrics["test_rows"] and 0 < metrics["deadly_share"] < 1:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        metrics["area_under_roc"] = evaluator.evaluate(
            training.filter_by_role(predictions, "test")
        )
    return metrics
