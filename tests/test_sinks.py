"""Stored-table semantics: full refresh, create-if-absent and append, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from meteoflow import jobs, schemas
from meteoflow.operators import quality
from meteoflow.operators.observations import RejectedLinesError
from meteoflow.plans.models import load_observation_lines, models_from_folder
from meteoflow.sinks import tables
from meteoflow.sinks.observations import read_rejects, read_typed
from meteoflow.sources.tables import LandedInputs
from tests.conftest import as_multiset
from tests.landing import make_landing, obs


def test_full_refresh_replaces_earlier_rows(spark, tmp_path, sf0001):
    target = str(tmp_path / "raw_observations")
    stale = spark.createDataFrame(
        [("OLD1", dt.date(2020, 5, 1), "TMAX", 1, None, None, "S", None)], schemas.RAW_OBSERVATIONS
    )
    tables.overwrite_observations(stale, target)
    result = jobs.full_refresh_sink(spark, sf0001, target)
    inputs = LandedInputs(spark, sf0001)
    typed = load_observation_lines(inputs.reading_lines, inputs.watch_list).typed
    assert as_multiset(result.collect()) == as_multiset(typed.collect())
    assert {p.name for p in (tmp_path / "raw_observations").iterdir() if p.name.startswith("year=")} == {
        "year=2024",
        "year=2025",
    }


def test_ensure_table_creates_once_and_keeps_rows(spark, tmp_path):
    path = str(tmp_path / "narratives")
    tables.ensure_table(spark, path, schemas.NARRATIVES)
    assert tables.read_table(spark, path, schemas.NARRATIVES).count() == 0
    row = [("Alpha", "ST1", dt.date(2024, 1, 1), "text", "m", dt.datetime(2026, 1, 1))]
    tables.append_table(spark.createDataFrame(row, schemas.NARRATIVES), path)
    for _ in range(2):
        tables.ensure_table(spark, path, schemas.NARRATIVES)
    stored = tables.read_table(spark, path, schemas.NARRATIVES)
    assert stored.count() == 1 and stored.schema == schemas.NARRATIVES


def test_append_keeps_existing_rows_even_for_a_repeated_key(spark, tmp_path):
    path = str(tmp_path / "log")
    row = [("Alpha", "ST1", dt.date(2024, 1, 1), "text", "m", dt.datetime(2026, 1, 1))]
    df = spark.createDataFrame(row, schemas.NARRATIVES)
    tables.append_table(df, path)
    tables.append_table(df, path)
    assert tables.read_table(spark, path, schemas.NARRATIVES).count() == 2


def test_strict_load_fails_and_keeps_the_stored_table(spark, tmp_path, sf0001):
    target = str(tmp_path / "observations")
    lenient = as_multiset(jobs.type_observations(spark, sf0001, target).collect())
    inputs = LandedInputs(spark, sf0001)
    load = load_observation_lines(inputs.reading_lines, inputs.watch_list)
    assert lenient == as_multiset(load.typed.collect())
    rejects = as_multiset(load.rejects.collect())
    assert rejects and as_multiset(read_rejects(spark, target).collect()) == rejects
    with pytest.raises(RejectedLinesError, match=str(sum(rejects.values()))):
        jobs.type_observations(spark, sf0001, target, strict=True)
    assert as_multiset(read_typed(spark, target).collect()) == lenient


def test_strict_load_of_good_lines(spark, tmp_path):
    # Made-up lines; a no-break space around a value is white space, too.
    lines = [("ST1.csv.gz", obs("ST1", "20240105", "TMAX", "\u00a07 ")), ("ST1.csv.gz", obs("ST1", "19900105", "TMAX", "x"))]
    inputs = make_landing(spark, tmp_path, reading_lines=lines, watch_list=[("A", "ST1")])
    for strict in (True, False):
        rows = jobs.type_observations(spark, inputs.folder, str(tmp_path / f"typed-{strict}"), strict).collect()
        assert [r.value for r in rows] == [7]


def test_checks_give_the_same_counts_with_and_without_a_mart(spark, data_root):
    models = models_from_folder(spark, str(data_root / "odd")).as_dict()
    apart = quality.quality_report(models).collect()
    together = quality.quality_report({k: v for k, v in models.items() if k != quality.MART_RELATION}).collect()
    assert len(apart) == 27 and as_multiset(apart) == as_multiset(together)
