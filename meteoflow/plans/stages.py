"""One run from landed inputs to a checked mart and new narratives.

Stages run in order and the first failure stops the run: later stages do not
start. The data checks run after the mart is stored and gate only the
narratives. Every stage writes its outputs to the warehouse folder, so a rerun
on unchanged input stores the same tables and adds no narratives.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteoflow.operators import diagnostics, narratives, observations, quality
from meteoflow.operators.narrative_model import Model
from meteoflow.plans import loading
from meteoflow.plans.narrate import NarrativeStore, narrate_pending
from meteoflow.sinks.tables import overwrite_table, read_table
from meteoflow.sources.tables import LandedInputs

QUALITY_REPORT = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def report_path(warehouse: str, name: str) -> str:
    return f"{warehouse}/reports/{name}"


def store_quality_report(spark: SparkSession, relations: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Evaluate all checks on ``relations``, store the report and return the stored copy."""
    path = report_path(warehouse, "quality_report")
    overwrite_table(quality.quality_report(relations), path)
    return read_table(spark, path, QUALITY_REPORT)


@dataclass
class StageResult:
    name: str
    status: str  # "ok", "failed" or "skipped"
    detail: str = ""


@dataclass
class RunOutcome:
    stages: list[StageResult] = field(default_factory=list)
    mart: DataFrame | None = None
    quality_report: DataFrame | None = None
    appended_narratives: DataFrame | None = None

    @property
    def succeeded(self) -> bool:
        return all(s.status == "ok" for s in self.stages)


STAGE_NAMES = (
    "missing_source_files",
    "load_raw_tables",
    "build_weather_models",
    "quality_report",
    "narratives",
)


def run_all_stages(
    spark: SparkSession,
    inputs: LandedInputs,
    warehouse: str,
    store: NarrativeStore,
    model: Model,
    model_name: str,
    start_date: dt.date = observations.DEFAULT_START_DATE,
    end_date: dt.date = observations.DEFAULT_END_DATE,
    strict: bool = False,
    batch_size: int = narratives.DEFAULT_BATCH_SIZE,
) -> RunOutcome:
    """Run every stage in order, stopping at the first failure; return what happened."""
    outcome = RunOutcome()
    state: dict[str, object] = {}

    def list_missing() -> None:
        missing = diagnostics.missing_source_files(inputs.watch_list, inputs.landed_files)
        overwrite_table(missing, report_path(warehouse, "missing_source_files"))

    def load() -> None:
        loading.load_raw_tables(spark, inputs, warehouse, start_date, end_date, strict)

    def build() -> None:
        state["models"] = loading.build_stored_models(spark, warehouse)

    def check() -> None:
        report = store_quality_report(spark, state["models"].as_dict(), warehouse)
        outcome.quality_report = report
        quality.require_passed([r.asDict() for r in report.collect()])

    def narrate() -> None:
        outcome.appended_narratives = narrate_pending(
            spark, state["models"].mart_daily_weather, store, model, model_name, batch_size
        )

    steps: list[tuple[str, Callable[[], None]]] = list(
        zip(STAGE_NAMES, (list_missing, load, build, check, narrate))
    )
    failed = False
    for name, step in steps:
        if failed:
            outcome.stages.append(StageResult(name, "skipped"))
            continue
        try:
            step()
            outcome.stages.append(StageResult(name, "ok"))
        except (quality.QualityGateError, observations.RejectedLinesError) as exc:
            # The data did not pass; any other error is a fault and ends the run.
            outcome.stages.append(StageResult(name, "failed", f"{type(exc).__name__}: {exc}"))
            failed = True
    if "models" in state:
        outcome.mart = loading.read_stored_mart(spark, warehouse)
    return outcome
