"""End-to-end tests on a small catalog with hand-computed expected reports."""

import csv

import pytest

from tests.support import build_csv_line, collect_sorted_rows, write_catalog
from wavetally import cli
from wavetally.plans.quality import audit_links
from wavetally.plans.reports import table_row_counts
from wavetally.schema import DAMAGE, EVENT, LOCATION
from wavetally.storage.store import Store

# All events and values are synthetic test data.
CATALOG = """\
year,month,day,the header is never read
second preamble record
2001,3,11,5,46,24.9,4,1,9,3, JAPAN ,"NORTH, EAST",38,142,30,60,5,4,100,20, Few ,50,200,4,1000,3000
2001,7,10,0,57,10,4,1,7,0,Japan,"north, east",38,143.3,10,2,,,20,,,,,,200,
2001,2,27,6,34,11.5,4,1,8.8,1,CHILE,"BAY ""A"" 1",-36.1,-72.9,12,30,,,60,,,,30,3,500,400
2001,6,23,,,,4,1,8.4,0,PERU,SOUTH,-16.3,-73.6,7,9,,,26.9,,,,0,,40,90
2001,9,29,,,,3,3,,0,SAMOA,O'NEIL REEF,-15.5,-172.1,5,4,,,9,,,,,,,7
2001,1,15,,,,4,6,,0,TONGA,WEST,-20.5,-175.4,2,1,,,0,,,,5,,3,
2001,,,,,,1,0,,0,FIJI,,,,,0,,,,,,,,,,
1960,5,22,19,11,17,4,1,9.5,2,CHILE,SOUTH,-38.1,-73.4,24,100,4.6,4,200,,,,100,4,,50
1960,3,20,,,,4,1,7.5,0,JAPAN,WEST,39.8,143.5,1,5,,,,,,,50,2,,
1933,3,2,,,,4,1,8.4,0,JAPAN,WEST,39.2,144.6,9,8,,,30,,,,,,60,10
1896,6,15,,,,4,1,8.3,0,JAPAN,WEST,39.5,144,,7,,,30,,,,,,,
1854,12,24,,,,4,1,8.4,0,JAPAN,SOUTH,33.1,135,,6,,,5,,,,,,,
1707,10,28,,,,4,1,8.4,0,JAPAN,SOUTH,33,136,,3,,,,,,,,,,
-479,,,,,,4,1,7,0,GREECE,GULF,39.7,23.3,,2,,,,,,,,,,
,abc,,,,,,,,,,,n/a,,,,,,1,,,,,,,
"""
# Expected contents of each report file, with newlines replaced by spaces.
EXPECTED_REPORTS = {
    1: "name,count Damage,15 Event,15 Tsunami,15",
    2: "YEAR,1,2,3,4,5 -479,greece,,,, 0,,,,, 1707,japan,,,, 1854,japan,,,, 1896,japan,,,, "
    "1933,japan,,,, 1960,chile,japan,,, 2001,japan,chile,fiji,peru,samoa",
    3: "country,year_1,year_2,year_3,year_4,year_5 ,0,,,, chile,1960,2001,,, fiji,2001,,,, "
    "greece,-479,,,, japan,2001,1707,1854,1896,1933 peru,2001,,,, samoa,2001,,,, tonga,2001,,,,",
    4: "country,damage_avg , chile,65.0 fiji, greece, japan,125.0 peru,0.0 samoa, tonga,5.0",
    5: "country,total_deaths chile,260 japan,185 peru,26 samoa,9 ,1",
    6: "year,total_deaths 2001,215 1960,200 1896,30 1933,30 1854,5",
    7: "year,total_tsunamis 2001,7 1960,2 -479,1 0,1 1707,1",
    8: "country,total_houses_destroyed japan,1260 chile,500 peru,40 tonga,3 ,",
    9: "country,total_houses_damaged japan,3010 chile,450 peru,90 samoa,7 ,",
    10: "country,avg_height chile,18.0 japan,12.5 peru,7.0 samoa,5.0 tonga,2.0 , fiji, greece,",
}


@pytest.fixture(scope="module")
def catalog_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("catalog") / "catalog.csv"
    path.write_text(CATALOG)
    return str(path)


def read_reports(folder):
    files = folder.glob("query_*.csv")
    return {
        int(path.stem[6:]): " ".join(path.read_text().splitlines()) for path in files
    }


def test_separate_commands_reset_load_and_report(spark, tmp_path, catalog_file):
    root = str(tmp_path / "store")
    output_dir = tmp_path / "results"
    assert cli.main(["reset", root]) == 0
    assert cli.main(["load", root, catalog_file]) == 0
    assert cli.main(["report", root, "--output", str(output_dir)]) == 0
    assert read_reports(output_dir) == EXPECTED_REPORTS

    store = Store(spark, root)
    events = collect_sorted_rows(store.read(EVENT))
    assert events[0] == (
        1,
        2001,
        3,
        11,
        None,
        46,
        24,
        "1",
        38.0,
        142.0,
        "japan",
        "north, east",
    )
    assert events[-1] == (15, 0, 0, 0, None, 0, 0, "", 0.0, 0.0, "", "")
    assert collect_sorted_rows(store.read(DAMAGE))[0] == (
        1,
        100,
        20,
        " Few ",
        50,
        200.0,
        "4",
        1000,
        3000,
        1,
    )
    assert store.read(LOCATION).isEmpty()


def test_invalid_file_is_fully_rejected_and_all_errors_are_reported(store, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "faults"
    write_catalog(
        input_dir / "a.csv",
        build_csv_line(year=1),
        "too,short",
        build_csv_line(total_deaths="many"),
    )
    write_catalog(
        input_dir / "b.csv", build_csv_line(year=2), "", build_csv_line(year=3)
    )

    assert cli.main(["load", store.root, str(input_dir)]) == cli.EXIT_INVALID_RECORDS
    assert collect_sorted_rows(store.read(EVENT), "id", "year") == [(1, 2), (2, 3)]

    cli.main(["export", store.root, "Quarantine", "--output", str(output_dir)])
    readers = (
        csv.DictReader(path.read_text().splitlines())
        for path in output_dir.glob("export-*.csv")
    )
    quarantined = (
        (row["position"], row["faults"], row["line"])
        for reader in readers
        for row in reader
    )
    assert sorted(quarantined) == [
        ("4", "wrong_width", "too,short"),
        ("5", "total_deaths:not_a_number", build_csv_line(total_deaths="many")),
    ]


def test_missing_paths_are_rejected_without_overwriting_reports(
    store, tmp_path, capsys
):
    missing_path = str(tmp_path / "missing")
    assert (
        cli.main(["report", missing_path, "--output", str(tmp_path)])
        == cli.EXIT_REFUSED
    )
    assert f"There is no store at {missing_path}" in capsys.readouterr().err
    assert read_reports(tmp_path) == {}
    assert cli.main(["load", store.root, missing_path]) == cli.EXIT_REFUSED


def test_jobs_can_be_listed_and_run_by_name(spark, data_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "location_count: Count the stored places.\n" in capsys.readouterr().out
    work_dir = tmp_path / "work"
    output_dir = str(tmp_path / "result")
    options = [f"--work-dir={work_dir}", f"--output={output_dir}"]
    cli.main(["run", "top_years_by_events", data_dir, *options])
    rows = (
        f"{year},{count}" for year, count in spark.read.parquet(output_dir).collect()
    )
    assert read_reports(work_dir / "reports") == {
        7: " ".join(["year,total_tsunamis", *rows])
    }
