"""Command line: run the whole job chain, or one named job, over a landing folder.

    python -m meteoflow list
    python -m meteoflow job daily_weather --landing /data/landed --output /data/out/daily
    python -m meteoflow run --landing /data/landed --warehouse /data/warehouse \\
        [--model my.module:generate --model-name my-model] [--strict] \\
        [--start-date 2024-01-01 --end-date 2025-12-31]
    python -m meteoflow run --files /data/landing --watch-list stations.csv --warehouse /data/wh

The landing folder holds the input tables as Parquet (``reading_lines.parquet``,
``watch_list.parquet``, ...). With ``--files`` it is instead a folder of landed
files (``<station_id>.csv.gz``, ``station-list.txt``, ``station-inventory.txt``,
``country-list.txt``) and ``--watch-list`` a CSV file with a ``city,station_id``
header. ``--model`` names a function from prompt text to
reply text; without it the offline template narrator is used.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import sys

from meteoflow import jobs
from meteoflow.operators.narrative_model import TEMPLATE_MODEL_NAME, template_model
from meteoflow.operators.observations import DEFAULT_END_DATE, DEFAULT_START_DATE
from meteoflow.plans.narrate import NarrativeStore
from meteoflow.plans.stages import run_all_stages
from meteoflow.session import build_session
from meteoflow.schemas import WATCH_LIST
from meteoflow.sources.files import landing_folder_inputs
from meteoflow.sources.tables import LandedInputs, read_input


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _load_model(spec: str | None):
    if not spec:
        return template_model
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meteoflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    job = sub.add_parser("job", help="run one named job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--landing", required=True)
    job.add_argument("--output", required=True)
    run = sub.add_parser("run", help="load, build, check and narrate")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing")
    source.add_argument("--files")
    run.add_argument("--watch-list")
    run.add_argument("--lookups", help="folder of the element_codes and flag_codes tables")
    run.add_argument("--warehouse", required=True)
    run.add_argument("--model")
    run.add_argument("--model-name", default=TEMPLATE_MODEL_NAME)
    run.add_argument("--strict", action="store_true")
    run.add_argument("--start-date", type=dt.date.fromisoformat, default=DEFAULT_START_DATE)
    run.add_argument("--end-date", type=dt.date.fromisoformat, default=DEFAULT_END_DATE)
    for p in (job, run):
        p.add_argument("--master")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(master=args.master)
    if args.command == "job":
        # An existing output folder is never replaced: the write fails instead.
        getattr(jobs, args.name)(spark, args.landing).write.mode("errorifexists").parquet(args.output)
        return 0
    if args.files:
        if not (args.watch_list and args.lookups):
            parser.error("--files needs --watch-list and --lookups")
        watch = spark.read.schema(WATCH_LIST).option("header", "true").csv(args.watch_list)
        inputs = landing_folder_inputs(
            spark,
            args.files,
            watch,
            read_input(spark, args.lookups, "element_codes"),
            read_input(spark, args.lookups, "flag_codes"),
        )
    else:
        inputs = LandedInputs(spark, args.landing)
    outcome = run_all_stages(
        spark,
        inputs,
        args.warehouse,
        NarrativeStore.under(args.warehouse),
        _load_model(args.model),
        args.model_name,
        args.start_date,
        args.end_date,
        strict=args.strict,
    )
    for stage in outcome.stages:
        print(f"{stage.name}: {stage.status} {stage.detail}".rstrip())
    return 0 if outcome.succeeded else 1


if __name__ == "__main__":
    sys.exit(main())
