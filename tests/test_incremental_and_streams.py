"""Incremental mart refresh and the streaming jobs agree with the batch mart."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from meteoflow.plans import incremental
from meteoflow.plans.incremental import read_mart, refresh_daily_mart, store_daily_mart
from meteoflow.plans.models import load_observation_lines, models_from_inputs
from meteoflow.sinks.observations import read_rejects
from meteoflow.sources.tables import LandedInputs
from meteoflow.streaming.daily import start_daily_weather_stream
from meteoflow.streaming.observations import (
    read_ingested,
    read_quarantined,
    start_observation_ingest,
)
from tests.conftest import as_multiset
from tests.landing import day, inventory_line, make_landing, obs, station_line


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return LandedInputs(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def batch_mart(inputs):
    return as_multiset(models_from_inputs(inputs).mart_daily_weather.collect())


def _split(lines, parts, index):
    return lines.where(F.pmod(F.xxhash64("source_file", "line"), F.lit(parts)) == index)


@pytest.mark.parametrize("parts", [2, 5])
def test_refresh_equals_full_mart_for_any_split(spark, tmp_path, inputs, batch_mart, parts):
    path = str(tmp_path / f"mart-{uuid.uuid4().hex[:6]}")
    lines = inputs.reading_lines
    store_daily_mart(spark, inputs.with_reading_lines(_split(lines, parts, 0)), path)
    for i in range(1, parts):
        refresh_daily_mart(spark, inputs.with_reading_lines(_split(lines, parts, i)), path)
    assert as_multiset(read_mart(spark, path).collect()) == batch_mart
    # Refreshing again with no new lines, or re-applying lines, changes nothing.
    refresh_daily_mart(spark, inputs.with_reading_lines(lines.limit(0)), path)
    refresh_daily_mart(spark, inputs.with_reading_lines(_split(lines, parts, 1)), path)
    assert as_multiset(read_mart(spark, path).collect()) == batch_mart


def _land(lines, folder, parts):
    for i in range(parts):
        _split(lines, parts, i).coalesce(1).write.mode("append").parquet(folder)


def test_observation_stream_survives_restart(spark, tmp_path, inputs):
    work = tmp_path / f"ingest-{uuid.uuid4().hex[:6]}"
    landing, raw, quarantine, checkpoint = (str(work / n) for n in ("landing", "raw", "quarantine", "cp"))
    lines = inputs.reading_lines
    first, rest = _split(lines, 3, 0), lines.where(F.pmod(F.xxhash64("source_file", "line"), F.lit(3)) != 0)
    _land(first, landing, 2)
    start_observation_ingest(spark, landing, inputs.watch_list, raw, quarantine, checkpoint,
                             max_files_per_trigger=1).awaitTermination()
    # Stopped; more files land; the restarted stream continues from its checkpoint.
    _land(rest, landing, 3)
    start_observation_ingest(spark, landing, inputs.watch_list, raw, quarantine, checkpoint,
                             max_files_per_trigger=1).awaitTermination()
    load = load_observation_lines(lines, inputs.watch_list)
    assert as_multiset(read_ingested(spark, raw).collect()) == as_multiset(load.typed.collect())
    assert as_multiset(read_quarantined(spark, quarantine).collect()) == as_multiset(load.rejects.collect())


def test_daily_stream_equals_batch_mart(spark, tmp_path, inputs, batch_mart):
    work = tmp_path / f"daily-{uuid.uuid4().hex[:6]}"
    landing, mart, quarantine, checkpoint, merge = (
        str(work / n) for n in ("landing", "mart", "quarantine", "cp", "merge")
    )
    lines = inputs.reading_lines
    _land(_split(lines, 2, 0), landing, 2)
    start_daily_weather_stream(spark, landing, inputs, mart, quarantine, checkpoint, merge,
                               max_files_per_trigger=1).awaitTermination()
    _land(_split(lines, 2, 1), landing, 2)
    start_daily_weather_stream(spark, landing, inputs, mart, quarantine, checkpoint, merge,
                               max_files_per_trigger=1).awaitTermination()
    assert as_multiset(read_mart(spark, mart).collect()) == batch_mart


def test_every_mart_follows_the_report_window(spark, tmp_path):
    # Made-up lines of one station, most of them after the default window.
    stations = [("Aville", "AA000000001")] + [("Elsewhere", f"ZZ{i:09}") for i in range(1_200)]
    lines = [("AA000000001.csv.gz", obs("AA000000001", f"{year}0301", "TMAX", "95")) for year in (2025, 2026, 2027)]
    inputs = make_landing(
        spark,
        tmp_path,
        reading_lines=lines,
        watch_list=stations,
        station_lines=[station_line("AA000000001", "10.0", "20.0", "5.0", "", "A")],
        inventory_lines=[inventory_line("AA000000001", "TMAX", "1990", "2030")],
    )
    window = {"start_date": day("2026-01-01"), "end_date": day("2026-12-31")}
    paths = [str(tmp_path / name) for name in ("stored", "refreshed", "streamed")]
    store_daily_mart(spark, inputs, paths[0], **window)
    store_daily_mart(spark, inputs.with_reading_lines(inputs.reading_lines.limit(0)), paths[1], **window)
    refresh_daily_mart(spark, inputs, paths[1])
    _land(inputs.reading_lines, str(tmp_path / "landing"), 1)
    folders = [str(tmp_path / name) for name in ("quarantine", "checkpoint", "work")]
    start_daily_weather_stream(
        spark, str(tmp_path / "landing"), inputs, paths[2], *folders, **window
    ).awaitTermination()
    batch = models_from_inputs(inputs, **window).mart_daily_weather
    for mart in [batch, *(read_mart(spark, path) for path in paths)]:
        assert [row.observation_date for row in mart.collect()] == [day("2026-03-01")]


def test_refresh_completes_an_interrupted_one(spark, tmp_path, inputs, batch_mart, monkeypatch):
    path = str(tmp_path / "mart")
    lines = inputs.reading_lines
    store_daily_mart(spark, inputs.with_reading_lines(_split(lines, 2, 0)), path, buckets=4)

    def stop_halfway(merged, mart_path):
        # Partitions are deleted before their new copies are moved in.
        for folder in (tmp_path / "mart").glob("observation_month=2024-0*"):
            folder.rename(tmp_path / f"lost-{folder.name}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "_replace_partitions", stop_halfway)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh_daily_mart(spark, inputs.with_reading_lines(_split(lines, 2, 1)), path)
    assert as_multiset(read_mart(spark, path).collect()) != batch_mart
    # The next refresh asks for other buckets; the stored ones stay.
    refresh_daily_mart(spark, inputs.with_reading_lines(_split(lines, 2, 1)), path, buckets=7)
    assert as_multiset(read_mart(spark, path).collect()) == batch_mart


WHOLE_RECORD = day("1990-01-01"), day("2026-12-31")


def test_moved_window_gives_the_marts_of_both_windows(spark, tmp_path, inputs, batch_mart):
    path, lines = str(tmp_path / "mart"), str(tmp_path / "observations")
    default = incremental.report_window(spark, path)
    store_daily_mart(spark, inputs, path)
    whole = as_multiset(models_from_inputs(inputs, *WHOLE_RECORD).mart_daily_weather.collect())
    for _ in range(2):  # the second run changes nothing
        incremental.move_report_window(spark, inputs, path, lines, *WHOLE_RECORD)
        assert as_multiset(read_mart(spark, path).collect()) == whole
    load = load_observation_lines(inputs.reading_lines, inputs.watch_list, *WHOLE_RECORD)
    assert as_multiset(read_rejects(spark, lines).collect()) == as_multiset(load.rejects.collect())
    # A refresh keeps the window, and moving back gives the mart of before.
    refresh_daily_mart(spark, inputs, path)
    assert as_multiset(read_mart(spark, path).collect()) == whole
    incremental.move_report_window(spark, inputs, path, lines, *default)
    assert as_multiset(read_mart(spark, path).collect()) == batch_mart


def test_refresh_completes_an_interrupted_move(spark, tmp_path, inputs, monkeypatch):
    path, lines = str(tmp_path / "mart"), str(tmp_path / "observations")
    store_daily_mart(spark, inputs, path)
    overwrite = incremental.overwrite_table

    def stop_before_the_mart(rows, target, partition_by=()):
        if target == path:
            raise RuntimeError("stopped")
        overwrite(rows, target, partition_by)

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "overwrite_table", stop_before_the_mart)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.move_report_window(spark, inputs, path, lines, *WHOLE_RECORD)
    refresh_daily_mart(spark, inputs.with_reading_lines(inputs.reading_lines.limit(0)), path)
    whole = models_from_inputs(inputs, *WHOLE_RECORD).mart_daily_weather
    assert as_multiset(read_mart(spark, path).collect()) == as_multiset(whole.collect())
