"""Tests for the join order of the Event, Tsunami and Damage tables, using synthetic rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, write_data_folder
from wavetally.plans import sql
from wavetally.plans.analysis import join_damage_chain

pytestmark = pytest.mark.usefixtures("as_if_large")

TEXT_COLUMNS = {"Event": "location", "Damage": "total_damage_desc"}


def write_tables(folder, largest, **tables):
    """Write a data folder, padding one table with unmatched rows to make it the ``largest``."""
    padding_rows = [
        {"id": -n, TEXT_COLUMNS[largest]: f"filler {n}"} for n in range(1, 3000)
    ]
    return write_data_folder(
        folder, **tables | {largest: [*tables.get(largest, []), *padding_rows]}
    )


@pytest.mark.parametrize("largest", TEXT_COLUMNS)
def test_larger_of_events_and_damages_is_shuffled_once(
    spark, tmp_path, capsys, largest
):
    join_damage_chain(spark, write_tables(tmp_path, largest)).explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert len(shuffles) == 4
    assert sum(TEXT_COLUMNS[largest] in columns for columns in shuffles) == 1


@pytest.mark.parametrize("largest", TEXT_COLUMNS)
def test_either_join_order_drops_unmatched_rows_and_keeps_duplicate_ids(
    spark, tmp_path, largest
):
    events = [
        {"id": 1, "country": ""},
        {"id": 1, "country": " peru "},
        {"id": 2},
        {"id": 3},
        {},
    ]
    id_pairs = [(1, 2), (2, 1), (2, 1), (3, None), (4, 99), (5, 2), (None, 2)]
    tsunamis = [{"id": n, "event_id": event_id} for n, event_id in id_pairs]
    id_pairs = [(1, 1), (1, 1), (2, 2), (3, 3), (4, 4), (5, None), (6, 99)]
    damages = [{"id": n, "tsunami_id": tsunami_id} for n, tsunami_id in id_pairs]
    folder = write_tables(
        tmp_path, largest, Event=events, Tsunami=tsunamis, Damage=damages
    )
    joined_df = join_damage_chain(spark, folder)
    assert Counter(row.damage_id for row in joined_df.collect()) == {1: 2, 2: 4}
    assert_matches_sql(joined_df, folder, sql.build_statement("join_damage_chain"))


@pytest.mark.parametrize("tsunami_count", [1, 18, 324])
def test_damage_rows_of_skewed_event_are_spread_across_partitions(
    spark, tmp_path, tsunami_count
):
    tsunamis = [{"id": n, "event_id": 1} for n in range(tsunami_count)]
    damages = [{"id": n, "tsunami_id": n % tsunami_count} for n in range(324)]
    folder = write_tables(
        tmp_path, "Event", Event=[{"id": 1}], Tsunami=tsunamis, Damage=damages
    )
    joined_df = join_damage_chain(spark, folder)
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 324
    assert max(partition_sizes.values()) < 100
