"""Write new narratives for station days that changed after theirs were generated.

One run:

1. finishes a run that was stopped, from the last step it noted: stored replies are not
   requested again;
2. finds the outdated station days and stores the prompts for their mart rows;
3. calls the model, storing each reply as it arrives, then the rejects of each request;
4. writes a copy of the narrative table in which the new narratives replace all rows of
   their station days, notes it, and puts it in place of the table.

A station day keeps its old rows until all narratives requested for it are accepted. Readers
that use :func:`meteoflow.plans.narrate.read_narratives` see each station day with its old or
its new narratives at any time. The table is written anew by each run that changes it, so
several loads are best followed by one run. The tables assume a single writer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow import schemas
from meteoflow.operators import narratives as ops
from meteoflow.operators.history import narrative_freshness
from meteoflow.operators.narrative_model import Model
from meteoflow.plans import narrate
from meteoflow.plans.narrate import NarrativeStore, Renewal
from meteoflow.sinks.tables import ensure_table, overwrite_table, read_table

RENEWED = T.StructType([*schemas.NARRATIVES, T.StructField("n_replaced", T.LongType())])


def _complete_days(requested: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accepted narratives of the station days for which every requested key is accepted."""
    answered = requested.distinct().join(accepted, list(ops.NARRATIVE_KEY), "left")
    days = answered.groupBy(*ops.STATION_KEY).agg(F.every(F.col("narrative").isNotNull()).alias("complete"))
    return accepted.join(days.where("complete"), list(ops.STATION_KEY), "left_semi")


def _store_merged(spark: SparkSession, store: NarrativeStore, renewal: Renewal, replies: DataFrame) -> None:
    """Store the new narratives of a run, and the narrative table with them in place of the old ones."""
    folder = narrate.renewal_folder(store, renewal.run)
    requested = spark.read.parquet(f"{folder}/prompts").select(F.inline("requested"))
    requested = requested.withColumn("observation_date", F.to_date("observation_date", "yyyy-MM-dd"))
    stored = read_table(spark, store.narratives, schemas.NARRATIVES)
    replaced = stored.groupBy(*ops.STATION_KEY).agg(F.count("*").alias("n_replaced"))
    new = (
        _complete_days(requested, narrate.first_accepted(replies))
        .withColumn("generated_at", narrate.ntz(renewal.generated_at))
        .join(replaced, list(ops.STATION_KEY))
    )
    overwrite_table(new.select(*RENEWED.fieldNames()), f"{folder}/renewed")
    new = read_table(spark, f"{folder}/renewed", RENEWED)
    kept = stored.join(new.select(*ops.STATION_KEY), list(ops.STATION_KEY), "left_anti")
    overwrite_table(kept.select(*schemas.NARRATIVES.fieldNames()).unionByName(new.drop("n_replaced")), f"{folder}/narratives")


def renew_outdated(
    spark: SparkSession,
    mart: DataFrame,
    changes: DataFrame,
    store: NarrativeStore,
    model: Model,
    model_name: str,
    batch_size: int = ops.DEFAULT_BATCH_SIZE,
    concurrent_calls: int | None = None,
) -> DataFrame:
    """Replace the narratives of all station days that changed since; return the rows written.

    ``mart`` holds the measures of all loads and ``changes`` the loads that changed them (see
    :func:`meteoflow.operators.history.measure_changes`). ``n_replaced`` counts the stored
    rows of the station day that went. Mart rows that were never narrated stay pending.
    """
    # Loads that arrive while this runs are later than its narratives.
    now = narrate.utc_now()
    for path, schema in (
        (store.narratives, schemas.NARRATIVES),
        (store.replies, narrate.REPLY_LOG),
        (store.rejects, narrate.REJECT_LOG),
    ):
        ensure_table(spark, path, schema)

    def finish(renewal: Renewal) -> DataFrame:
        folder = narrate.renewal_folder(store, renewal.run)
        if renewal.step == narrate.PROMPTED:
            prompts = spark.read.parquet(f"{folder}/prompts")
            replies = narrate.ask_once(prompts, renewal.run, model, model_name, f"{folder}/replies", concurrent_calls)
            narrate.log_replies(replies, store, renewal.run)
            _store_merged(spark, store, renewal, replies)
            narrate.note_renewal(spark, store, Renewal(renewal.run, renewal.generated_at, narrate.MERGED))
        narrate.put_renewal_in_place(spark, store)
        return read_table(spark, f"{folder}/renewed", RENEWED)

    last = narrate.last_renewal(spark, store)
    written = [finish(last)] if last is not None and last.step != narrate.FINISHED else []
    renewal = Renewal((last.run if last else 0) - 1, now, narrate.PROMPTED)
    outdated = narrative_freshness(read_table(spark, store.narratives, schemas.NARRATIVES), changes)
    rows = mart.join(outdated.select(*ops.STATION_KEY), list(ops.STATION_KEY), "left_semi").select(*schemas.MART_COLUMNS)
    prompts_path = f"{narrate.renewal_folder(store, renewal.run)}/prompts"
    overwrite_table(ops.narrative_prompts(ops.assign_batches(rows, batch_size)), prompts_path)
    n_batches = spark.read.parquet(prompts_path).count()
    if n_batches > narrate.REQUESTS_PER_RUN:
        raise ValueError(f"{n_batches} request batches are too many for one run; use larger batches")
    if n_batches:
        narrate.note_renewal(spark, store, renewal)
        written.append(finish(renewal))
    return reduce(DataFrame.unionByName, written) if written else spark.createDataFrame([], RENEWED)
