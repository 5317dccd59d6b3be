"""Resumable, idempotent narration of pending mart rows.

One run:

1. finishes runs that were stopped: what their stored replies hold is applied as in step 4,
   so no stored reply is requested again;
2. numbers the pending rows into batches and stores the prompts;
3. calls the model in parallel tasks. Each task stores every reply on its own as soon as it
   arrives, and a task that runs again takes the stored replies instead of calling again;
4. appends the accepted narratives and stores the rejects and raw replies of the run;
5. returns the rows this call appended.

A rerun with nothing pending makes no model call. Step 4 can be repeated after a stop:
narratives are anti-joined against the stored table, and a run's rejects and replies replace
those it stored before. The tables assume a single writer.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow import schemas
from meteoflow.operators import narratives as ops
from meteoflow.operators.narrative_model import Model, asker
from meteoflow.operators.replies import narrative_rejects, parse_narratives
from meteoflow.session import default_parallelism
from meteoflow.sinks.tables import append_table, ensure_table, overwrite_table, read_table

STORED_REPLY = T.StructType([*schemas.MODEL_REPLIES, T.StructField("error", T.StringType())])
REPLY_LOG = T.StructType([*STORED_REPLY, T.StructField("run_id", T.LongType())])
# Runs are noted when they start and when all they stored is applied.
RUN_LOG = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("finished", T.BooleanType())])

# A renewal has stored its prompts; its copy of the narrative table; and has put that in place.
PROMPTED, MERGED, FINISHED = RENEWAL_STEPS = ("prompted", "merged", "finished")
RENEWAL_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("generated_at", T.TimestampNTZType()),
        T.StructField("step", T.StringType()),
    ]
)

# Most request batches of a run; keeps request ids unique.
REQUESTS_PER_RUN = 1_000_000_000

REJECT_LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("observation_date", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("run_id", T.LongType()),
    ]
)


@dataclass(frozen=True)
class NarrativeStore:
    """Locations of the narrative table, the raw reply log and the reject log."""

    narratives: str
    replies: str
    rejects: str
    work: str

    @classmethod
    def under(cls, folder: str) -> NarrativeStore:
        return cls(
            narratives=f"{folder}/weather_narratives",
            replies=f"{folder}/narrative_replies",
            rejects=f"{folder}/narrative_rejects",
            work=f"{folder}/_narrative_work",
        )


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ntz(moment: dt.datetime):
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def first_accepted(replies: DataFrame) -> DataFrame:
    """Accepted records of raw replies, the first of each key."""
    return (
        parse_narratives(replies)
        .groupBy(*ops.NARRATIVE_KEY)
        .agg(F.min_by(F.struct("narrative", "model_name"), "request_id").alias("_first"))
        .select(*ops.NARRATIVE_KEY, "_first.narrative", "_first.model_name")
    )


def file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder named as Spark names it, and the folder's path there."""
    local = re.fullmatch(r"(?:file:/*(?=/))?(/.*)", path)
    return (pyarrow.fs.LocalFileSystem(), local[1]) if local else pyarrow.fs.FileSystem.from_uri(path)


def _store_replies(model: Model, model_name: str, folder: str):
    """Ask the model for each request and store its reply as a file of its own."""
    ask = asker(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        for batch in batches:
            for at, request in enumerate(batch.column("request_id").to_pylist()):
                target = f"{root}/request-{request}.parquet"
                if files.get_file_info(target).type == pyarrow.fs.FileType.NotFound:
                    reply, error = ask(batch.column("prompt")[at].as_py())
                    row = pa.table(
                        {
                            "request_id": batch.column("request_id").slice(at, 1),
                            "requested": batch.column("requested").slice(at, 1),
                            "reply": pa.array([reply], pa.string()),
                            "model_name": pa.array([model_name], pa.string()),
                            "received_at": pa.array([utc_now()], pa.timestamp("us")),
                            "error": pa.array([error], pa.string()),
                        }
                    )
                    # Readers skip the name it has while it is written.
                    partial = f"{root}/_{request}-{uuid.uuid4().hex}"
                    with files.open_output_stream(partial) as out:
                        pq.write_table(row, out)
                    files.move(partial, target)
            yield pa.RecordBatch.from_arrays([batch.column("request_id")], ["request_id"])

    return run


def _replace_run(rows: DataFrame, path: str, run: int) -> None:
    """Store ``rows`` as those of one run, in place of what it stored before."""
    (
        rows.withColumn("run_id", F.lit(run).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def log_replies(replies: DataFrame, store: NarrativeStore, run: int) -> None:
    """Store the rejects and the raw replies of one run."""
    _replace_run(narrative_rejects(replies), store.rejects, run)
    _replace_run(replies, store.replies, run)


def gather_replies(spark: SparkSession, folder: str) -> DataFrame:
    """All replies stored below ``folder``, copied from one file each into few files."""
    gathered = f"{folder}-gathered"
    read_table(spark, folder, STORED_REPLY).write.mode("overwrite").parquet(gathered)
    return read_table(spark, gathered, STORED_REPLY)


def ask_once(
    prompts: DataFrame, run: int, model: Model, model_name: str, folder: str, concurrent_calls: int | None
) -> DataFrame:
    """Store a reply below ``folder`` for each prompt that has none there yet; return all of them."""
    spark = prompts.sparkSession
    ensure_table(spark, folder, STORED_REPLY)
    request_id = (F.lit(run * REQUESTS_PER_RUN) + F.col("batch_no")).cast("long").alias("request_id")
    tasks = concurrent_calls or default_parallelism(spark)
    requests = prompts.repartitionByRange(tasks, "batch_no").select(request_id, "requested", "prompt")
    requests.mapInArrow(_store_replies(model, model_name, folder), "request_id long").count()
    return gather_replies(spark, folder)


@dataclass(frozen=True)
class Renewal:
    """A run that replaces stored narratives, and the last step that it noted."""

    run: int
    generated_at: dt.datetime
    step: str


def renewal_folder(store: NarrativeStore, run: int) -> str:
    return f"{store.work}/renewal{run}"


def last_renewal(spark: SparkSession, store: NarrativeStore) -> Renewal | None:
    """The latest renewal; renewals count down from -1, so their ids differ from other runs'."""
    path = f"{store.work}/renewals"
    ensure_table(spark, path, RENEWAL_LOG)
    order = F.struct(-F.col("run_id"), F.array_position(F.lit(list(RENEWAL_STEPS)), F.col("step")))
    row = read_table(spark, path, RENEWAL_LOG).agg(F.max_by(F.struct("*"), order).alias("last")).first()["last"]
    return Renewal(row["run_id"], row["generated_at"], row["step"]) if row else None


def note_renewal(spark: SparkSession, store: NarrativeStore, renewal: Renewal) -> None:
    row = (renewal.run, renewal.generated_at, renewal.step)
    append_table(spark.createDataFrame([row], RENEWAL_LOG).coalesce(1), f"{store.work}/renewals")


def read_narratives(spark: SparkSession, store: NarrativeStore) -> DataFrame:
    """The stored narratives, complete also while a renewal puts its copy of the table in place."""
    last = last_renewal(spark, store)
    merging = last is not None and last.step == MERGED
    path = f"{renewal_folder(store, last.run)}/narratives" if merging else store.narratives
    return read_table(spark, path, schemas.NARRATIVES)


def put_renewal_in_place(spark: SparkSession, store: NarrativeStore) -> None:
    """Make the copy noted by a renewal the narrative table, if that is not done yet."""
    last = last_renewal(spark, store)
    if last is not None and last.step == MERGED:
        overwrite_table(read_narratives(spark, store), store.narratives)
        note_renewal(spark, store, Renewal(last.run, last.generated_at, FINISHED))


def narrate_pending(
    spark: SparkSession,
    mart: DataFrame,
    store: NarrativeStore,
    model: Model,
    model_name: str,
    batch_size: int = ops.DEFAULT_BATCH_SIZE,
    concurrent_calls: int | None = None,
    keys=ops.STATION_KEY,
) -> DataFrame:
    """Narrate every pending mart row once; return the rows appended by this call.

    ``concurrent_calls`` bounds how many requests are in flight (default: one per core).
    """
    generated_at = ntz(utc_now())
    runs_path = f"{store.work}/runs"
    for path, schema in (
        (store.narratives, schemas.NARRATIVES),
        (store.replies, REPLY_LOG),
        (store.rejects, REJECT_LOG),
        (runs_path, RUN_LOG),
    ):
        ensure_table(spark, path, schema)

    put_renewal_in_place(spark, store)

    def stored_narratives() -> DataFrame:
        return read_table(spark, store.narratives, schemas.NARRATIVES)

    def note_run(run: int, finished: bool) -> None:
        append_table(spark.createDataFrame([(run, finished)], RUN_LOG).coalesce(1), runs_path)

    def finish_run(run: int, replies: DataFrame) -> None:
        # Requested keys were pending when the prompts were stored.
        append_table(
            first_accepted(replies).join(stored_narratives().select(*ops.NARRATIVE_KEY), list(ops.NARRATIVE_KEY), "left_anti").select(
                *ops.NARRATIVE_KEY, "narrative", "model_name", generated_at.alias("generated_at")
            ),
            store.narratives,
        )
        log_replies(replies, store, run)
        note_run(run, True)

    # One row or two per run.
    states = read_table(spark, runs_path, RUN_LOG).groupBy("run_id").agg(F.max("finished").alias("finished")).collect()
    for stopped in sorted(row["run_id"] for row in states if not row["finished"]):
        finish_run(stopped, gather_replies(spark, f"{store.work}/replies-{stopped}"))

    run = max((row["run_id"] for row in states), default=0) + 1
    prompts_path = f"{store.work}/prompts-{run}"
    pending = ops.pending_records(mart, stored_narratives(), keys)
    overwrite_table(ops.narrative_prompts(ops.assign_batches(pending, batch_size)), prompts_path)
    prompts = spark.read.parquet(prompts_path)
    n_batches = prompts.count()
    if n_batches > REQUESTS_PER_RUN:
        raise ValueError(f"{n_batches} request batches are too many for one run; use larger batches")
    if n_batches:
        replies_path = f"{store.work}/replies-{run}"
        ensure_table(spark, replies_path, STORED_REPLY)
        note_run(run, False)
        finish_run(run, ask_once(prompts, run, model, model_name, replies_path, concurrent_calls))
    return stored_narratives().where(F.col("generated_at") == generated_at)
