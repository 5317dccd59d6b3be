"""Report rules on rows built here (made-up stations, cities and texts)."""

from __future__ import annotations

import datetime as dt

from meteoflow import schemas
from meteoflow.operators import diagnostics, narratives

DAY = dt.date(2024, 1, 2)


def test_latest_narrative_wins_and_ties_take_the_smallest_text(spark):
    mart = spark.createDataFrame(
        [("Alpha", "ST1", "ONE", DAY) + (None,) * 7, ("Alpha", "ST2", "TWO", DAY) + (None,) * 7],
        schemas.DAILY_WEATHER,
    )
    t1, t2 = dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 2, 9)
    log = spark.createDataFrame(
        [
            ("Alpha", "ST1", DAY, "older", "m1", t1),
            ("Other", "ST1", DAY, "b newer", "m2", t2),  # city is not part of the match
            ("Alpha", "ST1", DAY, "a newer", "m3", t2),
            ("Alpha", "ST1", DAY, None, "m4", dt.datetime(2026, 1, 3, 9)),  # NULL text never counts
            ("Alpha", "ST2", DAY, None, "m5", t1),
        ],
        schemas.NARRATIVES,
    )
    rows = {r.station_id: r for r in narratives.mart_with_narratives(mart, log).collect()}
    assert (rows["ST1"].n_narratives, rows["ST1"].narrative, rows["ST1"].model_name) == (3, "a newer", "m3")
    assert (rows["ST2"].n_narratives, rows["ST2"].narrative) == (0, None)


def test_missing_files_count_zero_byte_files_and_compare_case(spark):
    watch = spark.createDataFrame([("A", "ST1"), ("B", "ST2"), ("C", "ST3"), ("C", "ST3")], schemas.WATCH_LIST)
    listing = spark.createDataFrame(
        [
            ("file:/landing/ST1.csv.gz", 0, dt.datetime(2026, 1, 1)),  # zero bytes still counts
            ("file:/landing/st2.csv.gz", 10, dt.datetime(2026, 1, 1)),  # other case: not ST2
            ("file:/landing/ST3.csv.gz.part", 0, dt.datetime(2026, 1, 1)),
            ("file:/landing/station-list.txt", 10, dt.datetime(2026, 1, 1)),
        ],
        schemas.LANDED_FILES,
    )
    missing = sorted(tuple(r) for r in diagnostics.missing_source_files(watch, listing).collect())
    assert missing == [
        ("ST2.csv.gz", "station"),
        ("ST3.csv.gz", "station"),
        ("country-list.txt", "shared"),
        ("format-notes.txt", "shared"),
        ("station-inventory.txt", "shared"),
    ]
