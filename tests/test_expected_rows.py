"""Reports and the mart over a small landing, against rows worked out by hand.

Stations, cities, readings and narratives are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from meteoflow import jobs
from meteoflow.sinks.tables import overwrite_table
from tests.conftest import as_multiset
from tests.landing import day, inventory_line, make_landing, obs, station_line

LINES = [
    obs("ST1", "20240101", "TMAX", "105"),
    obs("ST1", "20240101", "TMAX", "120", qflag="X"),  # flagged: not in the mart
    obs("ST1", "20240101", "TMAX", "110"),
    obs("ST1", "20240101", "PRCP", "32"),
    obs("ST1", "20240102", "WT01", "1"),  # no measure of the mart
    obs("ST1", "20240102", "SNOW", "7"),  # no inventory line
    obs("ST1", "20250301", "PRCP", "5"),  # after the inventory's last year
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    at = [dt.datetime(2024, 3, 10, h, m) for h, m in ((2, 45), (3, 15))]
    inputs = make_landing(
        spark,
        tmp_path_factory.mktemp("expected"),
        reading_lines=[("ST1.csv.gz", line) for line in LINES] + [("ST9.csv.gz", obs("ST9", "20240101", "TMAX", "1"))],
        station_lines=[station_line("ST1", "10.0000", "20.0000", "100.0", "AB", "FIRST")],
        inventory_lines=[
            inventory_line("ST1", "TMAX", "2024", "2025"),
            inventory_line("ST1", "PRCP", "2020", "2024"),
            inventory_line("ST1", "WT01", "2024", "2024"),
        ],
        watch_list=[("Alpha", "ST1"), ("Beta", "ST2")],
        narrative_log=[("Alpha", "ST1", day("2024-01-01"), text, "m", when) for text, when in zip(("old", "new"), at)],
    )
    return inputs.folder


NOTHING = (None,) * 5
EXPECTED = {
    "target_stations": [("Alpha", "ST1", "FIRST", 10.0, 20.0, 100.0, "AB", None)],
    "station_elements": [
        ("Alpha", "ST1", "FIRST", "TMAX", 2024, 2025),
        ("Alpha", "ST1", "FIRST", "PRCP", 2020, 2024),
        ("Alpha", "ST1", "FIRST", "WT01", 2024, 2024),
    ],
    "daily_weather": [
        ("Alpha", "ST1", "FIRST", day("2024-01-01"), 11.0, None, None, 3.2, None, None, None),
        ("Alpha", "ST1", "FIRST", day("2024-01-02"), None, None, *NOTHING),
    ],
    "empty_mart_days": [("Alpha", "ST1", "FIRST", day("2024-01-02"), ["WT01"])],
    "repeated_readings": [("ST1", day("2024-01-01"), "TMAX", 2, 2, 105, 110)],
    "flag_summary": [("X", "Outside bounds", 1, 1, day("2024-01-01"), day("2024-01-01"))],
    "check_units": [("WT01", 1, 1)],
    "inventory_coverage_gaps": [
        ("ST1", "SNOW", 2024, "no_inventory", 1, day("2024-01-02"), day("2024-01-02")),
        ("ST1", "PRCP", 2025, "year_out_of_range", 1, day("2025-03-01"), day("2025-03-01")),
    ],
    "configured_station_coverage": [("Alpha", "ST1", True, False, 7, 3, 2), ("Beta", "ST2", False, False, 0, 0, 0)],
    "next_batch": [("Alpha", "ST1", "FIRST", day("2024-01-02"), None, None, *NOTHING)],
    "monthly_station_summary": [
        ("Alpha", "ST1", "FIRST", day("2024-01-01"), 2, 11.0, None, 11.0, None, 3.2, 1, None)
    ],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_returns_the_expected_rows(spark, folder, name):
    assert as_multiset(getattr(jobs, name)(spark, folder).collect()) == as_multiset(EXPECTED[name])


def test_latest_narrative_does_not_depend_on_the_session_zone(spark, folder):
    # In New York the clock skips from 2:00 to 3:00 on this day.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = jobs.mart_with_narratives(spark, folder).where("n_narratives > 0").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.n_narratives, r.narrative) for r in rows] == [(2, "new")]


def test_refresh_replaces_all_partitions_in_every_overwrite_mode(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for year in (2020, 2024):
            overwrite_table(spark.createDataFrame([(1, year)], "a int, year int"), str(tmp_path / "t"), ["year"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.year for r in spark.read.parquet(str(tmp_path / "t")).collect()] == [2024]
