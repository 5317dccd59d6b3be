"""Numbers quoted in narratives checked against the mart, on invented texts and rows."""

from __future__ import annotations

import datetime as dt

from meteoflow import schemas
from meteoflow.operators.number_check import narrative_number_check

DAY = dt.date(2024, 1, 2)


def test_quoted_numbers_and_support(spark):
    mart = spark.createDataFrame(
        [
            ("Alpha", "ST1", "ONE", DAY, 25.05, -3.25, None, 0.30000000000000004, None, 120.0, 4.1),
            # A second row for the same station and day (another city) adds support.
            ("Beta", "ST1", "ONE", DAY, None, None, 7.0, None, None, None, None),
        ],
        schemas.DAILY_WEATHER,
    )
    stamp = dt.datetime(2026, 1, 1)
    texts = [
        # made-up narratives
        ("High 25.1 °C, low -3.3°C, mean 7 degrees.", "ST1", DAY),  # all supported
        ("Rain 0.3 mm and 120mm of snow on the ground, wind 4.1 m/s.", "ST1", DAY),
        ("It reached 30 °C with 5 mm of rain; wind 9.9 m/s.", "ST1", DAY),  # none supported
        ("Between 2024-01-02 and later, 3 stations and 12.5 °C.", "ST9", DAY),  # no mart row
        ("No numbers with units here: 42 and 7.", "ST1", DAY),
        (None, "ST1", DAY),  # NULL narratives are left out
    ]
    narratives = spark.createDataFrame(
        [("Alpha", station, day_, text, "m", stamp) for text, station, day_ in texts],
        schemas.NARRATIVES,
    )
    rows = [
        (r.station_id, r.has_mart_row, r.n_numbers, r.n_unsupported)
        for r in narrative_number_check(narratives, mart).collect()
    ]
    assert sorted(rows) == sorted(
        [
            ("ST1", True, 3, 0),
            ("ST1", True, 3, 0),
            ("ST1", True, 3, 3),
            ("ST9", False, 1, 1),
            ("ST1", True, 0, 0),
        ]
    )
