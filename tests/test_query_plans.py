"""Tests for the query plan properties that keep jobs fast on large tables."""

import re

import pyarrow.parquet as pq
import pytest

from wavetally.analytics.history import build_impact_history
from wavetally.analytics.reports import report
from wavetally.ingest.cleaning import clean_records, sound_records
from wavetally.plans.inputs import read_catalog_records, read_stored_catalog
from wavetally.plans.registry import get_jobs

# HotSpot interprets methods above this size instead of JIT-compiling them.
JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def parse_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(re.findall(r"(\w+):", schema) for schema in schemas)


@pytest.mark.parametrize(
    "name",
    [
        "audit_event_ranges",
        "check_column_types",
        "clean_event_fields",
        "clean_measure_fields",
        "clean_numeric_tokens",
        "project_location",
    ],
)
def test_row_level_jobs_scan_once_without_shuffle_or_python_udfs(
    spark, data_dir, explain, name
):
    operators = parse_plan_operators(explain(get_jobs()[name](spark, data_dir)))
    assert operators.count("Scan") == 1
    assert set(operators) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Filter",
        "Generate",
        "Expand",
    }


def test_filters_do_not_duplicate_cleaning_expressions(spark, data_dir, explain):
    cleaned_df = clean_records(read_catalog_records(spark, data_dir))
    operators = re.split(
        r"(?m)^\(\d+\) ", explain(cleaned_df.filter("faults is null and year > 0"))
    )
    assert sum("RLIKE" in operator for operator in operators) == 1


def test_death_report_reads_six_columns_and_avoids_global_sort(
    spark, data_dir, explain, as_if_large
):
    plan = explain(report(5).build(read_stored_catalog(spark, data_dir)))
    assert parse_scanned_columns(plan) == [
        ["id", "country"],
        ["id", "event_id"],
        ["total_deaths", "tsunami_id"],
    ]
    assert parse_plan_operators(plan).count("Exchange") == 5
    assert "TakeOrderedAndProject" in parse_plan_operators(plan)


@pytest.mark.parametrize("number", [2, 3])
def test_event_rankings_avoid_joins_and_apply_limit_before_shuffle(
    spark, data_dir, explain, number
):
    plan = explain(report(number).build(read_stored_catalog(spark, data_dir)))
    assert parse_scanned_columns(plan) == [["year", "country"]]
    assert parse_plan_operators(plan).count("Exchange") == 2
    assert parse_plan_operators(plan).count("WindowGroupLimit") == 2


def test_height_report_does_not_scan_damage_table(spark, data_dir, explain):
    plan = explain(report(10).build(read_stored_catalog(spark, data_dir)))
    assert parse_scanned_columns(plan) == [
        ["id", "country"],
        ["max_water_height", "event_id"],
    ]


@pytest.mark.parametrize("name", ["top_countries_in_period", "wave_height_exceedance"])
def test_year_filter_is_pushed_down_to_scan(spark, data_dir, explain, name):
    assert "GreaterThanOrEqual(year,1900)" in explain(get_jobs()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name", ["audit_links", "check_record_width", "hazard_grid", "join_damage_chain"]
)
def test_large_tables_avoid_broadcast_and_cartesian_joins(
    spark, data_dir, explain, as_if_large, name
):
    operators = parse_plan_operators(explain(get_jobs()[name](spark, data_dir)))
    assert not {"BroadcastExchange", "CartesianProduct"} & set(operators)


def test_history_materializes_unskewed_reports_once_and_sorts_them_in_one_scan(
    spark, data_dir, shared_folder, explain
):
    records = read_catalog_records(spark, data_dir)
    scans = parse_scanned_columns(explain(build_impact_history(records)))
    stored_count = sum(
        pq.read_metadata(part).num_rows for part in shared_folder.rglob("*.parquet")
    )
    assert stored_count == sound_records(records).count()
    assert (
        sum("impact" in columns and "_range" not in columns for columns in scans) == 1
    )
