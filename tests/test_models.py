"""Tests for the ML models: holdout metrics, label leakage and edge-case input."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    run_duckdb_query,
    collect_sorted_rows,
)
from wavetally.analytics.catalog import Catalog
from wavetally.models.countries import predict_countries
from wavetally.models.deadliness import predict_deadliness
from wavetally.models.source_zones import assign_zones
from wavetally.models.suspects import rank_suspects
from wavetally.models.wave_height import predict_heights
from wavetally.plans import models, sql
from wavetally.plans.inputs import read_stored_catalog
from wavetally.schema import DAMAGE, EVENT, TSUNAMI

EARTH_RADIUS_KM = 6371


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["data_dir", "large_dir"])
def sample_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_dir(request):
    return request.getfixturevalue(request.param)


def get_validated_predictions(spark, job_name, input_dir, work_dir):
    """Check all but the last column against SQL, then return the predictions and saved metrics."""
    df = getattr(models, job_name)(spark, input_dir, str(work_dir))
    expected = run_duckdb_query(
        input_dir, sql.build_deterministic_statement(job_name)
    ).fetchall()
    assert_same_rows(collect_sorted_rows(df, *df.columns[:-1]), expected)
    return df.toPandas(), json.loads((work_dir / "model" / "quality.json").read_text())


def to_unit_vectors(latitudes, longitudes):
    lat = np.radians(latitudes)
    lon = np.radians(longitudes)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1
    )


def great_circle_distance_km(a, b):
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin((np.linalg.norm(a - b, axis=-1) / 2).clip(max=1))
    )


def get_validated_zones(spark, input_dir):
    """Validate the zone assignments, then return each event's position and zone centroid."""
    zones = models.find_source_zones(spark, input_dir).toPandas().sort_values("id")
    events = (
        run_duckdb_query(
            input_dir, sql.build_deterministic_statement("find_source_zones")
        )
        .df()
        .sort_values("id")
    )
    assert list(zones.id) == list(events.id)
    assert (
        set(zones.zone) == set(range(1, zones.zone.nunique() + 1)) <= set(range(1, 21))
    )

    points = to_unit_vectors(events.latitude, events.longitude)
    centroids = to_unit_vectors(zones.centre_latitude, zones.centre_longitude)
    assert np.allclose(
        zones.distance_km, great_circle_distance_km(points, centroids), atol=1e-3
    )
    for zone in set(zones.zone):
        in_zone = (zones.zone == zone).to_numpy()
        [centroid], mean = np.unique(centroids[in_zone], axis=0), points[in_zone].mean(
            axis=0
        )
        assert great_circle_distance_km(mean / np.linalg.norm(mean), centroid) <= 100
        assert (
            great_circle_distance_km(points, centroid) >= zones.distance_km - 1
        ).all()
    return points, centroids


def test_wave_height_model_beats_geometric_mean_baseline(spark, sample_dir, tmp_path):
    pdf, metrics = get_validated_predictions(
        spark, "predict_wave_height", sample_dir, tmp_path
    )
    test = pdf[pdf.role == "test"]
    log_baseline = np.log(pdf[pdf.role == "train"].height).mean()
    log_rmse = math.sqrt((np.log(test.predicted_height / test.height) ** 2).mean())
    assert log_rmse <= 0.75 * math.sqrt(
        ((np.log(test.height) - log_baseline) ** 2).mean()
    )
    assert metrics["log_rmse"] == pytest.approx(log_rmse)


def test_deadliness_model_meets_auc_and_calibration_thresholds(
    spark, sample_dir, tmp_path
):
    pdf, metrics = get_validated_predictions(
        spark, "predict_deadly_events", sample_dir, tmp_path
    )
    test = pdf[pdf.role == "test"]
    deadly = test.deadly.astype(bool)
    auc = (test.probability.rank()[deadly].mean() - (deadly.sum() + 1) / 2) / (
        ~deadly
    ).sum()
    assert auc >= 0.78
    assert test.probability.mean() == pytest.approx(deadly.mean(), abs=0.07)
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_country_model_accuracy_is_at_least_90_percent(spark, sample_dir, tmp_path):
    pdf, metrics = get_validated_predictions(
        spark, "predict_missing_country", sample_dir, tmp_path
    )
    test = pdf[pdf.role == "test"]
    assert metrics["accuracy"] == pytest.approx(
        (test.country == test.predicted_country).mean()
    )
    assert metrics["accuracy"] >= 0.9


def test_zones_explain_at_least_90_percent_of_variance(spark, sample_dir):
    points, centroids = get_validated_zones(spark, sample_dir)
    assert ((points - centroids) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 10


def test_models_return_valid_output_for_edge_cases(spark, odd_dir, tmp_path):
    heights, _ = get_validated_predictions(
        spark, "predict_wave_height", odd_dir, tmp_path
    )
    assert heights.predicted_height.between(0, math.inf, inclusive="neither").all()
    deadliness, _ = get_validated_predictions(
        spark, "predict_deadly_events", odd_dir, tmp_path
    )
    assert deadliness.probability.between(0, 1).all()
    countries, _ = get_validated_predictions(
        spark, "predict_missing_country", odd_dir, tmp_path
    )
    assert set(countries.predicted_country) <= set(
        countries[countries.role == "train"].country
    )
    get_validated_zones(spark, odd_dir)
    suspects = (
        models.flag_suspect_records(spark, odd_dir)
        .toPandas()
        .sort_values("review_rank")
    )
    assert list(suspects.review_rank) == list(range(1, len(suspects) + 1))
    assert suspects.score.is_monotonic_decreasing


def test_holdout_labels_do_not_leak_into_predictions(spark, data_dir):
    def relabel_holdout(df, key, column, value):
        return df.withColumn(
            column, F.when(F.col(key) % 5 == 0, value).otherwise(F.col(column))
        )

    catalog = read_stored_catalog(spark, data_dir)
    events, tsunamis, damages = catalog
    altered_heights = catalog._replace(
        tsunamis=relabel_holdout(tsunamis, "id", "max_water_height", 500.0)
    )
    altered_deaths = catalog._replace(
        damages=relabel_holdout(damages, "tsunami_id", "total_deaths", 9)
    )
    for predict, inputs in (
        (predict_heights, (catalog, altered_heights)),
        (predict_deadliness, (catalog, altered_deaths)),
        (
            predict_countries,
            (events, relabel_holdout(events, "id", "country", "elsewhere")),
        ),
    ):
        results = (predict(dataset).rows for dataset in inputs)
        assert_same_rows(
            *(collect_sorted_rows(df, df.columns[0], df.columns[-1]) for df in results)
        )


def test_country_prediction_handles_antimeridian_and_requires_training_rows(spark):
    places = [
        (1, "east", 179.9),
        (2, "east", 179.9),
        (3, "far", 170.0),
        (4, "", -179.9),
    ]
    events = create_df(
        spark,
        EVENT,
        (
            {"id": n, "country": name, "latitude": 9.0, "longitude": lon}
            for n, name, lon in places
        ),
    )
    assert collect_sorted_rows(predict_countries(events).rows)[-1] == (
        4,
        "unlabelled",
        "",
        "east",
    )
    assert collect_sorted_rows(predict_countries(events.where("id = 4")).rows) == [
        (4, "unlabelled", "", None)
    ]


def test_identical_coordinates_form_a_single_zone(spark):
    events = create_df(
        spark, EVENT, ({"id": n, "latitude": 10.0, "longitude": 20.0} for n in (1, 2))
    )
    assert_same_rows(
        assign_zones(events).collect(), [(n, 1, 10.0, 20.0, 0.0) for n in (1, 2)]
    )


def test_height_unit_errors_rank_as_top_anomalies(spark, large_dir):
    catalog = read_stored_catalog(spark, large_dir)
    # Inject synthetic unit errors: centimetres instead of metres.
    height = F.col("max_water_height")
    corrupted = F.when(F.col("id") % 200 == 0, height * 100).otherwise(height)
    catalog = catalog._replace(
        tsunamis=catalog.tsunamis.withColumn("max_water_height", corrupted)
    )
    error_ids = (
        catalog.tsunamis.where("id % 200 = 0 and max_water_height > 0").toPandas().id
    )

    ranked = rank_suspects(catalog).toPandas()
    detected = ranked[
        ranked.tsunami_id.isin(error_ids) & (ranked.review_rank <= 0.03 * len(ranked))
    ]
    assert len(detected) >= 0.8 * len(error_ids)
    assert (detected.field == "max_water_height").mean() >= 0.9
    assert 30 <= (detected.value / detected.expected).median() <= 300


def test_rare_country_affects_predictions_at_high_cardinality(spark):
    countries = ["rare"] * 2 + [f"country {i % 1_201}" for i in range(6_000)]
    rows = [
        {"id": key, "event_id": key, "tsunami_id": key, "country": country}
        | {"max_water_height": 30.0 if key < 3 else 1 + key % 3 / 10}
        | {"total_deaths": int(key < 3 or key % 4 == 0)}
        for key, country in enumerate(countries, start=1)
    ]
    catalog = Catalog(
        *(create_df(spark, table, rows) for table in (EVENT, TSUNAMI, DAMAGE))
    )
    assert (
        predict_heights(catalog).rows.where("tsunami_id = 1").first().predicted_height
        > 15
    )
    assert (
        predict_deadliness(catalog).rows.where("tsunami_id = 1").first().probability
        > 0.7
    )


def test_errors_in_second_damage_rows_orphan_rows_and_signs_rank_high(spark, data_dir):
    # These errors are synthetic.
    major_tsunami = {
        "earthquake_magnitude": 9.0,
        "max_water_height": 30.0,
        "runups_num": 500,
    }
    impact = {
        "total_injuries": 90_000,
        "total_houses_destroyed": 80_000,
        "total_missing": 9_000,
    }
    tsunamis = [{"id": -1} | major_tsunami, {"id": -2, "max_water_height": -0.5}]
    damages = [
        {"id": -1, "tsunami_id": -1, "total_deaths": 50_000} | impact,
        {"id": -2, "tsunami_id": -1, "total_deaths": 5} | impact,
        {
            "id": -3,
            "total_deaths": 3_000_000,
            "total_injuries": 2,
            "total_houses_destroyed": 1,
        },
    ]
    catalog = read_stored_catalog(spark, data_dir)
    ranked_df = rank_suspects(
        catalog._replace(
            tsunamis=catalog.tsunamis.union(create_df(spark, TSUNAMI, tsunamis)),
            damages=catalog.damages.union(create_df(spark, DAMAGE, damages)),
        )
    )
    top_df = ranked_df.where(F.col("review_rank") <= 0.02 * ranked_df.count())
    assert set(collect_sorted_rows(top_df, "tsunami_id", "damage_id", "field")) >= {
        (-1, -2, "total_deaths"),
        (-2, None, "max_water_height"),
        (None, -3, "total_deaths"),
    }
