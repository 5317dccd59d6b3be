"""Physical plan shapes: no Python in the chain, no nested-loop joins, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from meteoflow import jobs, schemas
from meteoflow.operators.observations import LINE_BUCKETS, configured_files, file_bucket, observation_lines, station_file_name
from meteoflow.sinks.observations import store_landed_lines
from meteoflow.sources.tables import LandedInputs
from tests.conftest import as_multiset


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_chain_runs_in_the_jvm_without_nested_loops(spark, sf001):
    text = plan_text(jobs.weather_observations(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin",
                      "CartesianProduct"):
        assert forbidden not in text
    assert "BroadcastHashJoin" in text


def test_pivot_is_one_shuffle_with_partial_aggregation(spark, sf001):
    text = plan_text(jobs.daily_weather(spark, sf001))
    tree = text.split("\n\n")[0]
    # One hash shuffle on the station-day key; a small input is also spread
    # round-robin over the cores before parsing.
    assert text.count("Arguments: hashpartitioning(") == 1
    shuffles = tree.count("Exchange") - tree.count("BroadcastExchange")
    assert shuffles == 1 + text.count("Arguments: RoundRobinPartitioning(")
    assert tree.count("HashAggregate") == 2


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.daily_weather(spark, sf001))
    assert "ReadSchema: struct<source_file:string,line:string>" in text
    assert "ReadSchema: struct<station_id:string>" in text or "ReadSchema: struct<city:string,station_id:string>" in text


def test_filters_reach_the_stored_mart_partitions(spark, sf001, tmp_path):
    from meteoflow.plans.incremental import store_daily_mart

    path = str(tmp_path / "mart")
    store_daily_mart(spark, LandedInputs(spark, sf001), path)
    stored = spark.read.parquet(path).where(F.col("observation_month") == "2025-12")
    assert "PartitionFilters: [isnotnull(observation_month" in plan_text(stored)


def test_batch_numbering_reads_ranked_rows_once(spark, sf001):
    text = plan_text(jobs.assign_batches(spark, sf001))
    # The ranked rows come from the checkpoint, not from a second run of the chain.
    assert "ExistingRDD" in text and "reading_lines" not in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def file_bucket_of_station():
    return F.pmod(F.xxhash64(station_file_name(F.col("station_id"))), F.lit(LINE_BUCKETS))


@pytest.mark.parametrize("stations", [3, 40_000])
def test_only_folders_of_configured_stations_are_read(spark, sf0001, tmp_path, stations):
    inputs = LandedInputs(spark, sf0001)
    path = str(tmp_path / "reading_lines")
    store_landed_lines(inputs.reading_lines, path)
    stored = inputs.with_reading_lines(spark.read.schema(schemas.READING_LINES).parquet(path))
    # Made-up ids that share one file's folder: a long watch list that needs few folders.
    ids = spark.range(stations * 300).selectExpr("'city' AS city", "concat('S', id) AS station_id")
    bucket = configured_files(ids).select(file_bucket()).first()[0]
    watch = ids.where(file_bucket_of_station() == bucket).limit(stations).unionByName(inputs.watch_list.limit(1))
    lines = observation_lines(stored.reading_lines, watch)
    text = plan_text(lines)
    assert "PartitionFilters: [file_bucket" in text or "PartitionFilters: [isnotnull(file_bucket" in text
    assert as_multiset(lines.collect()) == as_multiset(observation_lines(inputs.reading_lines, watch).collect())
