"""Edge cases of typing, staging, enrichment, the mart and the checks, on rows built here.

All station ids, names and readings below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meteoflow.operators import diagnostics, marts, narratives, observations, quality
from meteoflow.plans.models import load_observation_lines, models_from_inputs
from tests.landing import day, inventory_line, make_landing, obs, station_line

ST1_LINES = [
    obs("ST1", "20240101", "TMAX", "100"),  # first day of the window
    obs("ST1", "20251231", "TMAX", "110"),  # last day of the window
    obs("ST1", "20231231", "TMAX", "120"),  # day before the window
    obs("ST1", "20260101", "TMAX", "130"),  # day after the window
    "ST1,20240230,TMAX,5,,,S,",  # impossible date
    "ST1,20240105,TMAX,abc,,,S,",  # value is not an integer
    "ST1,20240105,TMAX",  # only three fields
    "ST1,20230105,TMAX,abc,,,S,",  # bad value outside the window: dropped, no reject
    obs("ST1", "20240102", "TMIN", "-50"),
    obs("ST1", "20240102", "TMIN", "-20"),
    obs("ST1", "20240103", "WT01", "1"),  # only an element without a lookup row
    obs("ST1", "20240104", "TMAX", "200", qflag="X"),  # only flagged rows that day
    obs("ST1", "20240106", "TMAX", "50", qflag="X"),
    obs("ST1", "20240106", "TMIN", "10", qflag="?"),
    obs("ST1", "20240106", "PRCP", "5", qflag=" "),
    obs("ST1", "20240107", "TMAX", "600"),
    obs("ST1", "20240108", "TMAX", "601"),
    obs("ST1", "20240109", "TMAX", "-800"),
    obs("ST1", "20240110", "TMAX", "-801"),
    obs("ST1", "20240111", "TMAX", "700", qflag="X"),
    obs("ST1", "20240112", "PRCP", "-1"),
    obs("ST1", "20240113", "PRCP", "0"),
    obs("ST1", "20240114", "AWND", "-1"),
    obs("ST1", "20250105", "PRCP", "3"),  # PRCP inventory ends in 2024
    obs("ST1", "20240115", "SNOW", "4"),  # SNOW inventory starts in 2025
    obs("ST1", "20240116", "SNWD", "9"),  # SNWD inventory has a blank first year
    obs("ST1", "20240117", "TAVG", "7"),  # no TAVG inventory row
    obs("ST4", "20240101", "TMAX", "3"),  # a line naming another station
    "ST1,20240118,TMAX, 42 ,,,S,",  # value with spaces around it
]

STATION_LINES = [
    station_line("ST1", "10.0000", "20.0000", "100.0", "AB", "FIRST STATION", "GSN", "", "12345"),
    station_line("ST2", "n/a", "21.0000", "-999.9", "", ""),
    station_line("ST4", "11.0000", "22.0000", "5.0", "CD", "FOURTH"),
]

INVENTORY_LINES = [
    inventory_line("ST1", "TMAX", "2024", "2025"),
    inventory_line("ST1", "TMIN", "2024", "2025"),
    inventory_line("ST1", "TMIN", "2024", "2025"),  # repeated line
    inventory_line("ST1", "PRCP", "2020", "2024"),
    inventory_line("ST1", "AWND", "2024", "2025"),
    inventory_line("ST1", "SNOW", "2025", "2026"),
    inventory_line("ST1", "SNWD", "", "2025"),
    inventory_line("ST1", "WT01", "2024", "2025"),
    inventory_line("ST2", "TMAX", "2024", "2025"),
]

WATCH = [("Alpha", "ST1"), ("Alpha", "ST2"), ("Beta", "ST2"), ("Gamma", "ST3")]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    lines = [("ST1.csv.gz", line) for line in ST1_LINES]
    lines += [("ST2.csv.gz", obs("ST2", "20240101", "TMAX", "150"))]
    lines += [("ST3.csv.gz", obs("ST3", "20240101", "TMAX", "1"))]
    lines += [("ST9.csv.gz", obs("ST9", "20240101", "TMAX", "1"))]  # not configured
    return make_landing(
        spark,
        tmp_path_factory.mktemp("edge"),
        reading_lines=lines,
        station_lines=STATION_LINES,
        inventory_lines=INVENTORY_LINES,
        watch_list=WATCH,
    )


@pytest.fixture(scope="module")
def models(landing):
    return models_from_inputs(landing)


def test_window_and_rejects(landing):
    load = load_observation_lines(landing.reading_lines, landing.watch_list)
    rejects = {(r.line, r.reason) for r in load.rejects.collect()}
    assert rejects == {
        ("ST1,20240230,TMAX,5,,,S,", "bad_date"),
        ("ST1,20240105,TMAX,abc,,,S,", "bad_value"),
        ("ST1,20240105,TMAX", "short_line"),
    }
    dates = {r.date for r in load.typed.where(F.col("element") == "TMAX").collect()}
    assert day("2024-01-01") in dates and day("2025-12-31") in dates
    assert day("2023-12-31") not in dates and day("2026-01-01") not in dates
    padded = load.typed.where(F.col("date") == day("2024-01-18")).collect()
    assert [r.value for r in padded] == [42]
    # ST9 is not configured, so its file is not read at all.
    assert load.lines.where(F.col("source_file") == "ST9.csv.gz").count() == 0


def test_strict_mode_raises(landing):
    load = load_observation_lines(landing.reading_lines, landing.watch_list)
    with pytest.raises(observations.RejectedLinesError):
        observations.require_no_rejects(load.rejects)


def test_flags_keep_lone_space_raw_and_null_staged(landing, models):
    load = load_observation_lines(landing.reading_lines, landing.watch_list)
    raw = load.typed.where((F.col("date") == day("2024-01-06")) & (F.col("element") == "PRCP")).first()
    assert raw.qflag == " " and raw.mflag is None
    staged = models.stg_observations.where(
        (F.col("observation_date") == day("2024-01-06")) & (F.col("element") == "PRCP")
    ).first()
    assert staged.quality_flag is None


def test_station_staging(models):
    rows = {r.station_id: r for r in models.stg_stations.collect()}
    assert rows["ST2"].latitude is None and rows["ST2"].station_name == ""
    assert rows["ST2"].elevation == -999.9 and rows["ST2"].province is None
    assert rows["ST4"].gsn_flag is None and rows["ST4"].wmo_id is None
    assert rows["ST1"].wmo_id == "12345" and rows["ST1"].gsn_flag == "GSN"


def test_targets_drop_unlisted_and_multiply_cities(models):
    targets = sorted((r.city, r.station_id) for r in models.int_target_stations.collect())
    assert targets == [("Alpha", "ST1"), ("Alpha", "ST2"), ("Beta", "ST2")]


def test_inventory_range_join_and_multiplication(models):
    weather = models.int_weather_observations
    # Repeated TMIN inventory line doubles the enriched TMIN rows.
    assert weather.where(F.col("element") == "TMIN").count() == 2 * 3
    # Bounds are inclusive.
    assert weather.where(F.col("observation_date") == day("2025-12-31")).count() == 1
    # Out of range, blank bound and missing inventory drop rows.
    for element in ("SNOW", "SNWD", "TAVG"):
        assert weather.where(F.col("element") == element).count() == 0
    assert weather.where(F.col("observation_date") == day("2025-01-05")).count() == 0
    # ST2 is configured under two cities: its file is read once per watch-list
    # row (2), each line meets both targets (x2) and both cities' ranges (x2).
    assert weather.where(F.col("station_id") == "ST2").count() == 8


def test_quality_verdicts(models):
    rows = {
        (r.element, r.quality_flag): (r.quality_issue, r.is_quality_valid)
        for r in models.int_weather_observations.where(F.col("observation_date") == day("2024-01-06")).collect()
    }
    assert rows[("TMAX", "X")] == ("Outside bounds", False)
    assert rows[("TMIN", "?")] == (None, False)
    assert rows[("PRCP", None)] == (None, True)


def test_mart_rules(models):
    mart = {(r.city, r.station_id, r.observation_date): r for r in models.mart_daily_weather.collect()}
    tmin_day = mart[("Alpha", "ST1", day("2024-01-02"))]
    assert tmin_day.tmin_c == pytest.approx(-2.0)
    unknown_only = mart[("Alpha", "ST1", day("2024-01-03"))]
    assert all(unknown_only[c] is None for c in ("tmax_c", "tmin_c", "tavg_c", "precipitation_mm",
                                                 "snowfall_mm", "snow_depth_mm", "avg_wind_speed_ms"))
    assert ("Alpha", "ST1", day("2024-01-04")) not in mart
    assert mart[("Alpha", "ST1", day("2024-01-13"))].precipitation_mm == 0.0
    empty = marts.empty_mart_days(models.valid_observations).collect()
    assert [(r.observation_date, r.elements) for r in empty] == [(day("2024-01-03"), ["WT01"])]


def test_domain_checks(models):
    weather = models.int_weather_observations
    hot_cold = sorted(r.raw_value for r in quality.check_temperature_range(weather).collect())
    assert hot_cold == [-801, 601, 700]
    negative = [(r.element, r.raw_value) for r in quality.check_non_negative(weather).collect()]
    assert negative == [("PRCP", -1)]


def test_not_null_and_unique(spark):
    rel = spark.createDataFrame([("A",), ("A",), (None,), (None,)], "station_id string")
    relations = {name: rel for name in ("stg_stations", "stg_configured_stations", "int_target_stations")}
    repeated = quality.repeated_values(rel, "station_id").collect()
    assert [(r.value, r.occurrences) for r in repeated] == [("A", 2)]
    assert quality.check_unique(relations).count() == 3
    nulls = rel.agg(F.count_if(F.col("station_id").isNull())).first()[0]
    assert nulls == 2


def test_dropped_reasons(models):
    dropped = diagnostics.dropped_observations(
        models.stg_observations, models.int_target_stations, models.int_station_elements
    )
    reasons = {(r.station_id, r.element, r.observation_date.isoformat()): r.reason for r in dropped.collect()}
    assert reasons[("ST4", "TMAX", "2024-01-01")] == "not_target"
    assert reasons[("ST1", "TAVG", "2024-01-17")] == "no_inventory"
    assert reasons[("ST1", "SNWD", "2024-01-16")] == "null_bound"
    assert reasons[("ST1", "SNOW", "2024-01-15")] == "year_out_of_range"
    assert reasons[("ST1", "PRCP", "2025-01-05")] == "year_out_of_range"


def test_pending_keys_by_station_and_by_city(spark, models):
    stored = spark.createDataFrame(
        [("Alpha", "ST1", day("2024-01-01"), "text", "m", None)],
        "city string, station_id string, observation_date date, narrative string, "
        "model_name string, generated_at timestamp_ntz",
    )
    mart = models.mart_daily_weather.where(F.col("observation_date") == day("2024-01-01"))
    by_station = {(r.city, r.station_id) for r in narratives.pending_records(mart, stored).collect()}
    by_city = {
        (r.city, r.station_id)
        for r in narratives.pending_records(mart, stored, narratives.CITY_KEY).collect()
    }
    assert ("Alpha", "ST2") in by_station and ("Alpha", "ST2") not in by_city
    assert ("Beta", "ST2") in by_city


def test_batches_of_a_month(spark):
    rows = [
        (f"City{i % 7}", f"S{i:04d}", "", day("2024-03-01").replace(day=1 + i % 28))
        + (None,) * 7
        for i in range(250)
    ]
    pending = spark.createDataFrame(
        rows,
        "city string, station_id string, station_name string, observation_date date, "
        "tmax_c double, tmin_c double, tavg_c double, precipitation_mm double, "
        "snowfall_mm double, snow_depth_mm double, avg_wind_speed_ms double",
    )
    batched = narratives.assign_batches(pending, 100)
    sizes = sorted((r.batch_no, r["count"]) for r in batched.groupBy("batch_no").count().collect())
    assert sizes == [(0, 100), (1, 100), (2, 50)]
    ordered = [
        (r.observation_date, r.city, r.station_id)
        for r in batched.orderBy("batch_no", "position").collect()
    ]
    assert ordered == sorted(ordered)
    positions = batched.groupBy("batch_no").agg(F.min("position"), F.max("position")).collect()
    assert all(r[1] == 1 for r in positions)
