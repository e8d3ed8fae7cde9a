"""Tests on synthetic data for reports that share a single pass over the tables."""

import re

import pytest

from tests.support import write_data_folder
from wavetally.analytics.figures import compute_event_metrics
from wavetally.plans.inputs import read_stored_catalog


@pytest.fixture
def catalog(spark, tmp_path):
    """Build a catalog with null and empty keys, orphan rows, duplicate IDs and null measures."""
    event_rows = [
        (1, "peru", 2001),
        (1, "peru", 2001),
        (2, "peru", None),
        (3, None, 2001),
        (4, "", 0),
    ]
    events = [
        {"id": n, "country": country, "year": year} for n, country, year in event_rows
    ]
    tsunami_rows = [
        (1, 1, 2.0),
        (2, 2, 0.5),
        (2, 2, 0.5),
        (3, 3, None),
        (4, 4, 1.0),
        (5, None, 9.0),
    ]
    tsunamis = [
        {"id": n, "event_id": event_id, "max_water_height": h}
        for n, event_id, h in tsunami_rows
    ]
    damage_rows = [
        (1, 1, 5),
        (2, 2, 7),
        (3, 3, 1),
        (3, 3, 1),
        (4, 4, None),
        (5, 5, 50),
        (6, 99, 60),
    ]
    damages = [{"id": n, "tsunami_id": t, "total_deaths": d} for n, t, d in damage_rows]
    input_dir = write_data_folder(
        tmp_path, Event=[*events, {}], Tsunami=tsunamis, Damage=damages
    )
    return read_stored_catalog(spark, input_dir)


def test_tsunamis_are_shuffled_without_derived_metrics(catalog, capsys, as_if_large):
    compute_event_metrics(catalog).explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    columns = [re.findall(r"(\w+)#", shuffle) for shuffle in shuffles]
    assert ["tsunami_id", "id", "max_water_height"] in columns
