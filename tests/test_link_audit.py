"""Tests for the referential integrity audit on tables that exceed the per-task row limit."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from wavetally.analytics.catalog import Catalog
from wavetally.operators import sizing
from wavetally.quality.audits import find_broken_links
from wavetally.session import session_settings


@pytest.mark.parametrize("broadcast_limit", ["-1", "1k"])
def test_partitions_stay_within_row_limit(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(sizing, "ID_ROWS_PER_TASK", 500)
    ids_df = spark.range(4000)
    # Every foreign key is dangling, so each task outputs a violation for every row it checks.
    tsunamis_df, damages_df = (
        ids_df.withColumn(fk_column, -1 - ids_df.id)
        for fk_column in ("event_id", "tsunami_id")
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        violations_df = find_broken_links(Catalog(ids_df, tsunamis_df, damages_df))
        partition_sizes = Counter(
            row[0] for row in violations_df.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 4 * 4000
    assert max(partition_sizes.values()) <= 500


def test_audits_null_duplicate_and_hot_keys_across_partitions(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(sizing, "ID_ROWS_PER_TASK", 10)
    events = [(1,), (2,), (3,), (3,), (None,)]
    tsunamis = [(10, 1), (11, 2), (12, 2), (13, None), (14, 99)]
    damages = [
        *((n, 10) for n in range(60)),
        (60, 11),
        (61, 13),
        (62, None),
        (63, 9),
        (63, 9),
    ]
    catalog = Catalog(
        spark.createDataFrame(events, "id bigint"),
        spark.createDataFrame(tsunamis, "id bigint, event_id bigint"),
        spark.createDataFrame(damages, "id bigint, tsunami_id bigint"),
    )
    expected = [
        ("Event", 2, "many_children", 2),
        *[("Event", 3, "no_child", 0)] * 2,
        ("Event", None, "no_child", 0),
        ("Tsunami", 10, "many_children", 60),
        ("Tsunami", 12, "no_child", 0),
        ("Tsunami", 13, "null_link", None),
        ("Tsunami", 14, "dangling_link", None),
        ("Tsunami", 14, "no_child", 0),
        ("Damage", 62, "null_link", None),
        *[("Damage", 63, "dangling_link", None)] * 2,
    ]
    assert_same_rows(find_broken_links(catalog).collect(), expected)
