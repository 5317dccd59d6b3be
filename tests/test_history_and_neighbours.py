"""Load history, outdated narratives, station records and substitutes on rows built here.

Stations, readings and narratives are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.operators import history, nearest, records
from meteoflow.plans import incremental, loads
from meteoflow.plans.models import load_observation_lines, models_from_inputs
from meteoflow.sinks.observations import read_rejects, read_typed
from meteoflow.operators.enrich import with_scaled_values
from meteoflow.sources.tables import LandedInputs
from tests.conftest import as_multiset
from tests.landing import day, inventory_line, make_landing, obs, station_line

FIRST, SECOND, THIRD = (dt.datetime(2026, 2, d, 6) for d in (1, 2, 3))
FILE = "ST1.csv.gz"


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    later = [
        (FIRST, FILE, obs("ST1", "20240105", "TMAX", "120")),  # corrected upwards
        (FIRST, FILE, obs("ST1", "20240105", "TMAX", "120")),  # and re-sent within the load
        (SECOND, FILE, obs("ST1", "20240105", "TMAX", "90")),  # a lower value changes nothing
        (SECOND, FILE, obs("ST1", "20240105", "TMAX", "300", qflag="X")),  # a flagged one neither
        (SECOND, "OTHER.csv.gz", obs("OTHER", "20240105", "TMAX", "1")),  # not configured
        (THIRD, FILE, obs("ST1", "20240105", "PRCP", "0")),  # a missing measure arrives
        (THIRD, FILE, obs("ST1", "20240106", "WT01", "1")),  # a new day without a measure
    ]
    return make_landing(
        spark,
        tmp_path_factory.mktemp("history"),
        reading_lines=[(FILE, obs("ST1", "20240105", "TMAX", "100")), (FILE, obs("ST1", "20240105", "TMAX", "80"))],
        later_lines=later,
        watch_list=[("A", "ST1"), ("B", "ST1")],
        station_lines=[station_line("ST1", "1", "2", "3", "", "ONE"), station_line("ST1", "1", "2", "3", "", "TWO")],
        inventory_lines=[inventory_line("ST1", e, "2000", "2030") for e in ("TMAX", "PRCP", "WT01", "TMAX")],
    )


def test_history_settles_on_the_largest_value(landing):
    rows = history.station_day_history(
        loads.valid_observations_of_loads(landing, loads.lines_of_all_loads(landing)), history.load_numbers(landing.later_lines)
    ).collect()
    tmax = sorted(tuple(r)[3:] for r in rows if r.element == "TMAX")
    assert tmax == [(0, None, 2, 80, 100, None, 100), (1, FIRST, 1, 120, 120, 100, 120), (2, SECOND, 1, 90, 90, 120, 120)]
    assert [r.load_number for r in rows if r.element == "PRCP"] == [3]


def test_later_loads_are_taken_once_and_accounted_for(spark, landing, tmp_path, monkeypatch):
    folder = str(tmp_path / "store")
    loads.store_first_load(spark, landing, folder)
    upsert = incremental.upsert_mart

    def stop(*args):
        raise RuntimeError("stopped")

    # Only the first two loads are there, and the run stops before the mart changes.
    early = landing.with_reading_lines(landing.reading_lines)
    early.__dict__["later_lines"] = landing.later_lines.where(landing.later_lines.loaded_at < THIRD)
    monkeypatch.setattr(incremental, "upsert_mart", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        loads.take_later_loads(spark, early, folder)
    monkeypatch.setattr(incremental, "upsert_mart", upsert)
    for _ in range(2):  # the second run finds nothing new
        loads.take_later_loads(spark, landing, folder)
        account = sorted(tuple(r) for r in loads.read_account(spark, folder).collect())
        # The station is configured for two cities and listed with two names: four mart rows a day.
        assert account == [(1, FIRST, 2, 0, 0, 4, 4), (2, SECOND, 2, 0, 0, 0, 4), (3, THIRD, 2, 0, 4, 4, 8)]
    whole = landing.with_reading_lines(landing.reading_lines.unionByName(landing.later_lines.drop("loaded_at")))
    mart = incremental.read_mart(spark, loads.mart_path(folder))
    assert as_multiset(mart.collect()) == as_multiset(models_from_inputs(whole).mart_daily_weather.collect())
    load = load_observation_lines(whole.reading_lines, whole.watch_list)
    assert as_multiset(read_typed(spark, loads.lines_path(folder)).collect()) == as_multiset(load.typed.collect())


def test_accounts_and_tables_of_all_given_loads(spark, sf0001, tmp_path):
    inputs, folder = LandedInputs(spark, sf0001), str(tmp_path / "store")
    loads.store_first_load(spark, inputs, folder)
    loads.take_later_loads(spark, inputs, folder)
    account = loads.read_account(spark, folder).orderBy("load_number").collect()
    whole = inputs.with_reading_lines(inputs.reading_lines.unionByName(inputs.later_lines.drop("loaded_at")))
    mart = incremental.read_mart(spark, loads.mart_path(folder))
    assert as_multiset(mart.collect()) == as_multiset(models_from_inputs(whole).mart_daily_weather.collect())
    load = load_observation_lines(whole.reading_lines, whole.watch_list)
    assert as_multiset(read_typed(spark, loads.lines_path(folder)).collect()) == as_multiset(load.typed.collect())
    assert as_multiset(read_rejects(spark, loads.lines_path(folder)).collect()) == as_multiset(load.rejects.collect())
    assert account[-1].n_mart_rows == mart.count()
    # Load by load: the mart after each, and what differs from the one before.
    lines, before = inputs.reading_lines, None
    for row in account[:3]:
        before = {tuple(r)[:4]: tuple(r) for r in models_from_inputs(inputs.with_reading_lines(lines)).mart_daily_weather.collect()}
        lines = lines.unionByName(inputs.later_lines.where(inputs.later_lines.loaded_at == row.loaded_at).drop("loaded_at"))
        after = {tuple(r)[:4]: tuple(r) for r in models_from_inputs(inputs.with_reading_lines(lines)).mart_daily_weather.collect()}
        assert (row.n_new_rows, row.n_mart_rows) == (len(after) - len(before), len(after))
        assert row.n_changed_rows == sum(after[key] != old for key, old in before.items())


def test_narratives_are_outdated_by_later_changes_only(spark, landing):
    at = {name: moment for name, moment in (("early", dt.datetime(2026, 1, 1)), ("first", FIRST), ("late", THIRD))}
    log = [("Elsewhere", "ST1", day("2024-01-05"), name, name, moment) for name, moment in at.items()]
    log += [log[0], ("A", "ST1", day("2024-01-05"), None, "none", at["early"])]
    log += [("A", "ST1", day("2024-01-06"), "new day", "new", at["early"])]
    valid = with_scaled_values(loads.valid_observations_of_loads(landing, loads.lines_of_all_loads(landing)), landing.element_codes)
    found = history.narrative_freshness(spark.createDataFrame(log, schemas.NARRATIVES), history.measure_changes(valid))
    rows = sorted((r.model_name, r.changed_measures, r.first_changed_at) for r in found.collect())
    assert rows == [
        ("early", ["tmax_c", "precipitation_mm"], FIRST),
        ("early", ["tmax_c", "precipitation_mm"], FIRST),
        ("first", ["precipitation_mm"], THIRD),
        ("new", [], THIRD),
    ]


def test_days_are_ranked_in_their_stations_record(spark):
    def mart_row(date, tmax, tmin, rain, name="ONE"):
        return ("A", "ST1", name, day(date), tmax, tmin, None, rain, None, None, None)

    mart = spark.createDataFrame(
        [
            mart_row("2001-01-01", 5.0, -5.0, 0.0), mart_row("2002-01-09", 7.0, None, None),
            mart_row("2003-01-09", 9.0, -1.0, 2.0), mart_row("2003-02-09", 99.0, -99.0, 99.0),
            mart_row("2003-01-09", 99.0, -99.0, 99.0, name="TWO"),
            mart_row("2024-01-31", 7.0, -3.0, None), mart_row("2025-01-31", 50.0, -3.0, 0.0), mart_row("2024-03-01", 1.0, 1.0, 1.0),
        ],
        schemas.DAILY_WEATHER,
    )
    rows = {str(r.observation_date): tuple(r)[4:] for r in records.days_against_record(mart, day("2024-01-01")).collect()}
    assert rows == {
        "2024-01-31": (3, 7.0, -3.0, 1.0, 2, 1, None),
        "2025-01-31": (3, 7.0, -3.0, 1.0, 0, 1, 2),
        "2024-03-01": (0, None, None, None, 0, 0, 0),
    }


def test_more_stations_give_more_tasks_not_larger_ones(spark):
    dates = ("2023-01-01", "2024-01-01")
    rows = [("A", f"ST{i}", "NAME", day(date), 1.0 * i, None, None, None, None, None, None) for i in range(800) for date in dates]
    found = records.days_against_record(spark.createDataFrame(rows, schemas.DAILY_WEATHER), day("2024-01-01"), n_stations=800)
    stations = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in stations) == 800
    assert max(n for _, n in stations) < 3 * records.STATIONS_PER_TASK


def great_circle(a, b) -> float:
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, x)) for x in (a, b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def test_nearest_stations_equal_brute_force(spark):
    drawn = random.Random(3)
    places = [(drawn.uniform(-90, 90), drawn.uniform(-180, 180)) for _ in range(80)]
    places += [(90.0, 10.0), (-90.0, 0.0), (89.9, -170.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (1e-9, 179.99999)]
    places += [(50 + drawn.gauss(0, 0.05), 10 + drawn.gauss(0, 0.05)) for _ in range(60)]  # a dense town
    stations = [(f"S{i % 130:03}", *place) for i, place in enumerate(places)]  # some have two positions
    covering = {f"S{i:03}" for i in range(0, 130, 3)}
    schema = "station_id string, element string, latitude double, longitude double"
    found = nearest.nearest_with_element(
        spark.createDataFrame([(s, "TMAX", *place) for s, *place in stations if s not in covering], schema),
        spark.createDataFrame([(s, "TMAX", *place) for s, *place in stations if s in covering], schema),
    ).collect()
    assert {r.station_id for r in found} == {s for s, *_ in stations} - covering
    for row in found:
        own = [place for s, *place in stations if s == row.station_id]
        wanted = min((great_circle(a, b), s) for a in own for s, *b in stations if s in covering)
        assert row.distance_km == pytest.approx(wanted[0], abs=1e-6)
        assert row.substitute_id == wanted[1]


def test_substitutes_without_a_candidate_stay_empty(spark):
    stations = spark.createDataFrame(
        [("A", 10.0, 20.0), ("B", 91.0, 0.0), ("C", None, 5.0)], "station_id string, latitude double, longitude double"
    )
    inventory = spark.createDataFrame([("B", "TMAX", 2000, 2030)], "station_id string, element string, first_year int, last_year int")
    configured = spark.createDataFrame([("x", "A"), ("y", "A"), ("z", "C"), ("z", "D")], schemas.WATCH_LIST)
    codes = spark.createDataFrame([("TMAX", "", 0.1, "C")], schemas.ELEMENT_CODES)
    found = nearest.substitute_stations(configured, stations, inventory, codes, 2024, 2025)
    assert [tuple(r) for r in found.collect()] == [("A", "TMAX", None, None)]
