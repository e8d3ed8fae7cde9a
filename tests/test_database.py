"""Tests for the JDBC store, using the embedded database bundled with Spark."""

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import create_df, collect_sorted_rows
from wavetally.schema import DAMAGE, EVENT, LOCATION
from wavetally.session import session_settings
from wavetally.sources.database import SETTINGS_PREFIX, Database


def test_replace_overwrites_table_and_preserves_values(spark, shared_folder):
    # The synthetic SQL injection payload checks that data is never executed.
    descriptions = [
        None,
        "",
        " ",
        "'); DROP TABLE Damage; --",
        "x\r\ny",
        "ё🌊" * 40_000,
    ]
    damages = [
        {"id": 2**40 * n, "total_damage_desc": text}
        for n, text in enumerate(descriptions, -2)
    ]
    places = [{"id": 1, "country": "🌊" * 250}]
    database = Database.from_session(spark, or_embedded=True)
    for table, rows in ((DAMAGE, damages), (DAMAGE, damages[1:]), (LOCATION, places)):
        database.replace(table, create_df(spark, table, rows))
        assert collect_sorted_rows(database.read(table)) == collect_sorted_rows(
            create_df(spark, table, rows)
        )
    with pytest.raises(ValueError, match="over 250 characters"):
        database.replace(
            LOCATION, create_df(spark, LOCATION, [{"id": 1, "location": "x" * 251}])
        )
    assert database.read(LOCATION).count() == 1


def test_append_rolls_back_when_last_table_fails(spark, shared_folder):
    database = Database.from_session(spark, or_embedded=True)
    database.append_all(
        (table, create_df(spark, table, [{"id": 1}])) for table in (EVENT, DAMAGE)
    )
    with pytest.raises(
        Py4JJavaError, match="duplicate key"
    ), database.change() as transaction:
        transaction.append(EVENT, create_df(spark, EVENT, [{"id": 2}]))
        transaction.append(DAMAGE, create_df(spark, DAMAGE, [{"id": 1}]))
    assert (
        collect_sorted_rows(database.read(EVENT), "id")
        == collect_sorted_rows(database.read(DAMAGE), "id")
        == [(1,)]
    )


def test_connection_settings_come_from_session_and_repr_hides_password(spark):
    # The URL and credentials are fake; no connection is opened.
    settings = {
        "url": "jdbc:postgresql://db.invalid/x",
        "password": "made-up",
        "connections": "3",
    }
    with session_settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in settings.items()}
    ):
        database = Database.from_session(spark)
    assert database == Database(spark, settings["url"], {"password": "made-up"}, 3)
    assert "made-up" not in repr(database)


def test_cluster_requires_database_url(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=f"{SETTINGS_PREFIX}url"):
        Database.from_session(spark, or_embedded=True)
