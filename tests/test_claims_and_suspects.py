"""Claims of narratives and contradictory measures. Measures and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from meteoflow import schemas
from meteoflow.operators.claims import narrative_claim_check
from meteoflow.operators.suspects import suspect_measures
from tests.landing import day


def _mart(spark, days, names=("ONE",)):
    """Mart rows of one station from (date, tmax, tmin, precipitation, snowfall)."""
    rows = [
        ("Coldwell", "ST1", name, date, high, low, None, rain, snow, None, None)
        for date, high, low, rain, snow in days
        for name in names
    ]
    return spark.createDataFrame(rows, schemas.DAILY_WEATHER)


def test_suspects_need_all_values_they_compare(spark):
    first = day("2024-03-01")
    highs = [10.0, 35.0, 10.0, None, 36.0, 11.0, 34.9, 10.0]
    days = [(first + dt.timedelta(i), high, None, None, None) for i, high in enumerate(highs)]
    days += [
        (day("2024-06-01"), 5.0, 5.1, None, None),
        (day("2024-06-03"), 20.0, 7.0, None, 1.0),
        (day("2024-06-05"), None, 6.9, None, 1.0),
        (day("2024-06-07"), 20.0, None, None, 1.0),
    ]
    rows = {tuple(r)[1:] for r in suspect_measures(_mart(spark, days, ("ONE", "TWO"))).collect()}
    assert rows == {
        (day("2024-03-02"), "tmax_c", "spike", 35.0),
        (day("2024-06-01"), "tmin_c", "low_above_high", 5.1),
        (day("2024-06-03"), "snowfall_mm", "warm_snow", 1.0),
    }


def test_equal_values_in_succession_skip_days_without_one(spark):
    first = day("2024-03-01")
    lows = [1.0, None, 1.0, 1.0, 2.0, 1.0]
    mart = _mart(spark, [(first + dt.timedelta(i), None, low, None, None) for i, low in enumerate(lows)])
    found = suspect_measures(mart, stuck_values=3).collect()
    assert sorted(r.observation_date.day for r in found) == [1, 3, 4]
    assert suspect_measures(mart, stuck_values=4).count() == 0


def test_each_claim_gets_a_verdict(spark):
    mart = _mart(spark, [(day("2024-03-01"), 26.0, 13.3, 0.4, None)], ("ONE", "TWO"))
    texts = [
        "A cool day in Coldwell: the low was 13.3°C while the high reached 27.0°C. No precipitation was recorded.",
        "Temperatures ranged from 13.3 °C to 26.0 °C on 2024-03-02! Thunderstorms rolled in.",
        "On March 1, 2024, precipitation totalled 0.4 mm. It snowed. All was well.",
        None,
        "",
    ]
    rows = [("Coldwell", "ST1", day("2024-03-01"), text, "m", dt.datetime(2026, 1, i + 1)) for i, text in enumerate(texts)]
    rows.append(("Coldwell", "ST2", day("2024-03-01"), "A warm day.", "m", dt.datetime(2026, 1, 9)))
    found = narrative_claim_check(spark.createDataFrame(rows, schemas.NARRATIVES), mart).collect()
    got = {(r.generated_at.day, r.statement_no, r.claim, r.measure, r.verdict) for r in found}
    assert len(found) == len(got)
    assert got == {
        (1, 1, "words", "tmax_c", "contradicted"),
        (1, 1, "number", "tmin_c", "supported"),
        (1, 1, "number", "tmax_c", "contradicted"),
        (1, 2, "words", "precipitation_mm", "contradicted"),
        (2, 1, "number", "tmin_c", "supported"),
        (2, 1, "number", "tmax_c", "supported"),
        (2, 1, "date", None, "contradicted"),
        (2, 2, "unmeasured_weather", None, "unsupported"),
        (3, 1, "date", None, "supported"),
        (3, 1, "number", "precipitation_mm", "supported"),
        (3, 2, "words", "snowfall_mm", "unsupported"),
        (3, 3, "unrecognised", None, "unrecognised"),
        (9, 1, "words", "tmax_c", "unsupported"),
    }
