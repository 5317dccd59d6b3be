"""Resumable narration with well-behaved and faulty fake models.

The mart rows, cities and model replies here are made up for the tests.
"""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.operators import narratives
from meteoflow.operators.narrative_model import prompt_records, template_model
from meteoflow.plans import narrate
from meteoflow.plans.narrate import REJECT_LOG, REPLY_LOG, NarrativeStore, narrate_pending
from meteoflow.sinks.tables import read_table
from tests.landing import day

MART_SCHEMA = schemas.DAILY_WEATHER


@pytest.fixture()
def mart(spark):
    rows = []
    for i in range(230):
        city = f"City{i % 5}"
        rows.append((city, f"S{i % 23:03d}", f"Name {i % 23}", day("2024-02-01").replace(day=1 + i % 20),
                     1.0 * i, None, 0.5, None, 2.0, None, 3.5))
    # The same station and day under a second station name: one narrative key.
    rows.append(("City0", "S000", "Other name", day("2024-02-01"), 9.0, None, None, None, None, None, None))
    return spark.createDataFrame(rows, MART_SCHEMA).dropDuplicates(list(schemas.MART_KEYS))


def _store(tmp_path):
    return NarrativeStore.under(str(tmp_path / f"store-{uuid.uuid4().hex[:6]}"))


def _keys(df):
    return [(r.city, r.station_id, r.observation_date) for r in df.collect()]


def test_template_run_stores_every_pending_key_once_then_nothing(spark, tmp_path, mart):
    store = _store(tmp_path)
    first = narrate_pending(spark, mart, store, template_model, "template", batch_size=40, concurrent_calls=3)
    keys = _keys(first)
    expected = {(r.city, r.station_id, r.observation_date) for r in mart.collect()}
    assert len(keys) == len(set(keys)) == len(expected)
    assert set(keys) == expected
    calls = []

    def counting(prompt):
        calls.append(prompt)
        return template_model(prompt)

    second = narrate_pending(spark, mart, store, counting, "template", batch_size=40)
    assert second.count() == 0 and calls == []
    assert narratives.pending_records(mart, read_table(spark, store.narratives, schemas.NARRATIVES)).count() == 0


def faulty_model(prompt: str) -> str:
    """Drops the first record, repeats the second, alters the third, junk for some batches."""
    records = prompt_records(prompt)
    if records and records[0]["observation_date"].endswith("-05"):
        return "Sorry, no JSON today."
    out = []
    for i, r in enumerate(records):
        rec = {k: r[k] for k in ("city", "station_id", "observation_date")}
        rec["narrative"] = f"Report {i}"
        if i == 0:
            continue
        if i == 1:
            out.append(dict(rec))
        if i == 2:
            rec["station_id"] = rec["station_id"].lower()
        out.append(rec)
    return json.dumps({"narratives": out})


def test_faulty_model_stores_good_records_once_and_keeps_rejects(spark, tmp_path, mart):
    store = _store(tmp_path)
    appended = narrate_pending(spark, mart, store, faulty_model, "faulty", batch_size=25)
    keys = _keys(appended)
    assert len(keys) == len(set(keys)) > 0
    rejects = spark.read.parquet(store.rejects)
    reasons = {r.reason for r in rejects.select("reason").distinct().collect()}
    assert {"not_returned", "repeated_record", "unrequested_key"} <= reasons
    stored = read_table(spark, store.narratives, schemas.NARRATIVES)
    still_pending = narratives.pending_records(mart, stored)
    assert still_pending.count() > 0
    # A second run with a good model completes the rest without storing a key twice.
    narrate_pending(spark, mart, store, template_model, "template", batch_size=25)
    stored = read_table(spark, store.narratives, schemas.NARRATIVES)
    all_keys = _keys(stored)
    assert len(all_keys) == len(set(all_keys))
    assert narratives.pending_records(mart, stored).count() == 0


def test_failing_calls_do_not_fail_the_run(spark, tmp_path, mart):
    store = _store(tmp_path)

    def broken(prompt):
        raise RuntimeError("service unavailable")

    assert narrate_pending(spark, mart, store, broken, "broken", batch_size=50).count() == 0
    errors = read_table(spark, store.replies, REPLY_LOG).where(F.col("error").isNotNull()).count()
    assert errors == 5


class Stop(BaseException):
    """Ends a task at once, unlike an error of the model."""


def counted_model(folder, stop_after=None):
    """The template model, noting each call as a file; it may stop the task after some calls.

    Every third call is answered with junk, which gives rejects.
    """

    def model(prompt: str) -> str:
        n = len(list(folder.iterdir()))
        if n == stop_after:
            raise Stop
        (folder / f"{n:03}").write_text(prompt)
        return "no JSON" if n % 3 == 2 else template_model(prompt)

    return model


def test_stop_between_calls_loses_and_repeats_nothing(spark, tmp_path, mart):
    store = _store(tmp_path)
    calls = tmp_path / "calls"
    calls.mkdir()
    with pytest.raises(Exception, match="Stop"):
        narrate_pending(spark, mart, store, counted_model(calls, 4), "m", batch_size=20, concurrent_calls=1)
    assert read_table(spark, store.narratives, schemas.NARRATIVES).count() == 0
    before = [prompt_records(p.read_text()) for p in sorted(calls.iterdir())]
    later_calls = tmp_path / "later"
    later_calls.mkdir()
    appended = narrate_pending(spark, mart, store, counted_model(later_calls), "m", batch_size=20, concurrent_calls=1)
    after = [prompt_records(p.read_text()) for p in sorted(later_calls.iterdir())]

    def key(record):
        return record["city"], record["station_id"], record["observation_date"]

    # Of the four stored replies the third was junk: its records are rejected and asked for again.
    accepted = {key(r) for at in (0, 1, 3) for r in before[at]}
    assert not accepted & {key(r) for records in after for r in records}
    assert accepted <= {(c, s, str(d)) for c, s, d in _keys(appended)}
    rejects = read_table(spark, store.rejects, REJECT_LOG)
    rejected = {(r.city, r.station_id, r.observation_date) for r in rejects.where("run_id = 1").collect()}
    assert {key(r) for r in before[2]} <= rejected
    assert read_table(spark, store.replies, REPLY_LOG).where("run_id = 1").count() == 4


def test_stop_before_the_run_is_noted_as_finished(spark, tmp_path, mart, monkeypatch):
    store = _store(tmp_path)
    replace = narrate._replace_run

    def stop_at_replies(rows, path, run):
        if path == store.replies:
            raise RuntimeError("stopped")
        replace(rows, path, run)

    with monkeypatch.context() as patched:
        patched.setattr(narrate, "_replace_run", stop_at_replies)
        with pytest.raises(RuntimeError, match="stopped"):
            narrate_pending(spark, mart, store, faulty_model, "m", batch_size=50)
    rejects = read_table(spark, store.rejects, REJECT_LOG).count()
    narratives_before = read_table(spark, store.narratives, schemas.NARRATIVES).count()
    # Finishing the run again adds neither rejects nor narratives; a good model does the rest.
    narrate_pending(spark, mart, store, template_model, "m", batch_size=50)
    assert read_table(spark, store.rejects, REJECT_LOG).where("run_id = 1").count() == rejects
    stored = _keys(read_table(spark, store.narratives, schemas.NARRATIVES))
    assert len(stored) == len(set(stored)) > narratives_before


def test_prompt_holds_rules_and_each_payload_once(spark, mart):
    batched = narratives.assign_batches(mart, 100)
    prompts = narratives.narrative_prompts(batched).collect()
    payloads = {r.payload for r in narratives.narrative_payloads(mart).collect()}
    seen = []
    for row in prompts:
        assert "two to three sentences" in row.prompt and "metres per second" in row.prompt
        records = prompt_records(row.prompt)
        assert len(records) == row.n_records
        seen.extend(json.dumps(r, sort_keys=True) for r in records)
    assert len(seen) == len(set(seen)) == len(payloads)


def test_payload_leaves_out_missing_measures(spark, mart):
    row = narratives.narrative_payloads(mart.limit(1)).first()
    members = json.loads(row.payload)
    assert "tmin_c" not in members and members["tavg_c"] == 0.5
    assert members["observation_date"] == row.observation_date.isoformat()


def test_generation_settings_reach_models_that_take_them(spark, mart):
    from meteoflow.operators.narrative_model import call_model

    prompts = narratives.narrative_prompts(narratives.assign_batches(mart.limit(5), 5))

    def strict(prompt, temperature, response_format):
        assert temperature == 0.2 and response_format == "json"
        return template_model(prompt)

    def plain(prompt):
        return template_model(prompt)

    for model in (strict, plain):
        rows = call_model(prompts, model).collect()
        assert len(rows) == 1 and rows[0].error is None
