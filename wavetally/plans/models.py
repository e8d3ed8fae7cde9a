"""Jobs that learn from the catalog. Those with test rows save their quality as ``quality.json``."""

import json

from pyspark.sql import DataFrame, SparkSession

from wavetally.models.countries import predict_countries
from wavetally.models.deadliness import predict_deadliness
from wavetally.models.source_zones import assign_zones
from wavetally.models.suspects import rank_suspects
from wavetally.models.training import Predictions
from wavetally.models.wave_height import predict_heights
from wavetally.plans.inputs import read_stored_catalog, read_stored_table, work_path
from wavetally.schema import EVENT
from wavetally.storage.files import HadoopFileSystem


def predict_wave_height(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict each tsunami's wave height from its earthquake, cause and country."""
    return _save_metrics(
        predict_heights(read_stored_catalog(spark, data_dir)), work_dir
    )


def predict_deadly_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict each tsunami's probability of causing deaths from its physical measures and place."""
    return _save_metrics(
        predict_deadliness(read_stored_catalog(spark, data_dir)), work_dir
    )


def predict_missing_country(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict each event's country from its coordinates."""
    return _save_metrics(
        predict_countries(read_stored_table(spark, data_dir, EVENT)), work_dir
    )


def find_source_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into twenty geographic source zones, assigning each to the nearest."""
    return assign_zones(read_stored_table(spark, data_dir, EVENT))


def flag_suspect_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stored records for review by how anomalous one measure is given the others."""
    return rank_suspects(read_stored_catalog(spark, data_dir))


def _save_metrics(predictions: Predictions, work_dir: str | None) -> DataFrame:
    spark = predictions.rows.sparkSession
    path = f"{work_path(spark, work_dir, 'model')}/quality.json"
    HadoopFileSystem(spark, path).create_text(
        path, json.dumps(predictions.quality), replace=True
    )
    return predictions.rows
