"""Renewal of outdated narratives. Stations, readings, narratives and replies are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from meteoflow import schemas
from meteoflow.operators.history import narrative_freshness
from meteoflow.operators.narrative_model import prompt_records, template_model
from meteoflow.operators.narratives import pending_records
from meteoflow.plans import narrate, renew
from meteoflow.plans.narrate import NarrativeStore, narrate_pending, read_narratives
from meteoflow.sinks.tables import overwrite_table
from tests.landing import day

OLD, LOADED = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
CHANGES = "station_id string, observation_date date, changes array<struct<loaded_at: timestamp_ntz, measures: array<string>>>"
DAYS = [day("2024-03-01"), day("2024-03-02"), day("2024-03-03")]


@pytest.fixture()
def mart(spark):
    """Two cities share ST1, so each of its days has two narratives to renew."""
    rows = [(city, "ST1", "ONE", date, 9.5, *[None] * 6) for city in ("A", "B") for date in DAYS]
    return spark.createDataFrame(rows, schemas.DAILY_WEATHER)


@pytest.fixture()
def changes(spark):
    return spark.createDataFrame([("ST1", date, [(LOADED, ["tmax_c"])]) for date in DAYS[:2]], CHANGES)


@pytest.fixture()
def store(spark, tmp_path):
    log = [("A", "ST1", DAYS[0], "old", "m", OLD), ("Former", "ST1", DAYS[0], None, "m", OLD), ("A", "ST1", DAYS[1], "old", "m", OLD)]
    log += [("A", "ST1", DAYS[2], "unchanged", "m", OLD), ("C", "ST9", DAYS[0], "other", "m", OLD)]
    store = NarrativeStore.under(str(tmp_path / "store"))
    overwrite_table(spark.createDataFrame(log, schemas.NARRATIVES), store.narratives)
    return store


def _run(spark, mart, changes, store, model=template_model, **options):
    return renew.renew_outdated(spark, mart, changes, store, model, "new", **options)


def _texts(spark, store):
    return sorted((r.city, r.observation_date.day, r.model_name) for r in read_narratives(spark, store).collect())


RENEWED = [("A", 1, "new"), ("A", 2, "new"), ("A", 3, "m"), ("B", 1, "new"), ("B", 2, "new"), ("C", 1, "m")]


def test_outdated_days_are_replaced_once(spark, mart, changes, store):
    written = _run(spark, mart, changes, store).collect()
    assert sorted((r.city, r.observation_date.day, r.n_replaced) for r in written) == [("A", 1, 2), ("A", 2, 1), ("B", 1, 2), ("B", 2, 1)]
    assert _texts(spark, store) == RENEWED
    assert narrative_freshness(read_narratives(spark, store), changes).count() == 0

    def never(prompt):
        raise AssertionError("called again")

    assert _run(spark, mart, changes, store, never).count() == 0
    assert spark.read.parquet(store.rejects).count() == 0


def test_a_day_stays_until_all_its_narratives_are_accepted(spark, mart, changes, store):
    def leaves_one_out(prompt):
        left = [r for r in prompt_records(prompt) if (r["city"], r["observation_date"]) != ("B", "2024-03-01")]
        return json.dumps({"narratives": [{**{k: r[k] for k in ("city", "station_id", "observation_date")}, "narrative": "x"} for r in left]})

    # In requests of one record each, the answered one of the first day is of another request.
    written = _run(spark, mart, changes, store, leaves_one_out, batch_size=1).collect()
    assert {r.observation_date for r in written} == {DAYS[1]}
    assert ("A", 1, "m") in _texts(spark, store) and ("Former", 1, "m") in _texts(spark, store)
    assert [r.reason for r in spark.read.parquet(store.rejects).collect()] == ["not_returned"]
    assert {r.observation_date for r in _run(spark, mart, changes, store).collect()} == {DAYS[0]}
    assert _texts(spark, store) == RENEWED


@pytest.mark.parametrize("at", ["log_replies", "note_renewal", "overwrite_table"])
def test_a_stopped_run_is_finished_without_new_calls(spark, mart, changes, store, monkeypatch, at):
    original, calls = getattr(narrate, at), []

    def stop(*args):
        calls.append(args)
        # The first note says that the prompts are stored.
        if at == "note_renewal" and len(calls) == 1:
            return original(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(narrate, at, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            _run(spark, mart, changes, store)
    days = {(r.station_id, r.observation_date) for r in read_narratives(spark, store).collect()}
    assert days == {("ST9", DAYS[0]), *[("ST1", date) for date in DAYS]}

    def never(prompt):
        raise AssertionError("called again")

    written = _run(spark, mart, changes, store, never).collect()
    assert sorted(r.n_replaced for r in written) == [1, 1, 2, 2]
    assert _texts(spark, store) == RENEWED


def test_narration_of_new_rows_finishes_a_stopped_renewal_first(spark, mart, changes, store, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(narrate, "overwrite_table", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            _run(spark, mart, changes, store)
    new = spark.createDataFrame([("C", "ST9", "NINE", DAYS[1], *[1.0] * 7)], schemas.DAILY_WEATHER)
    assert narrate_pending(spark, new, store, template_model, "new").count() == 1
    assert _run(spark, mart, changes, store).count() == 0
    assert _texts(spark, store) == sorted([*RENEWED, ("C", 2, "new")])
    assert pending_records(new, read_narratives(spark, store)).count() == 0
