"""Selecting, batching and serialising mart rows for the text model, and reading back.

Batches are numbered without a global sort on one task: rows are ranked inside
(day, city) groups, and each group's starting offset comes from a small
summary with one row per (day, city).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.session import checkpoint_root

STATION_KEY = ("station_id", "observation_date")
CITY_KEY = ("city", "observation_date")
NARRATIVE_KEY = ("city", "station_id", "observation_date")
BATCH_ORDER = ("observation_date", "city", "station_id", "station_name")
DEFAULT_BATCH_SIZE = 100

# Writing rules sent with every request.
PROMPT_RULES = """\
Write a short weather report for each record listed below.

Rules:
- Use only the measurements present in the record; invent no weather conditions.
- Do not mention measurements that are missing from a record.
- Repeat city, station_id and observation_date exactly as given.
- Write two to three sentences per record.
- Units: temperatures are degrees Celsius; precipitation, snowfall and snow depth
  are millimetres; wind speed is metres per second.

Reply with JSON only, shaped as
{"narratives": [{"city": "...", "station_id": "...", "observation_date": "yyyy-MM-dd", "narrative": "..."}]}
with one entry per record.

Records, one JSON object per line:
"""


def pending_records(mart: DataFrame, narratives: DataFrame, keys=STATION_KEY) -> DataFrame:
    """Mart rows with no stored narrative under ``keys``; a NULL narrative still counts as stored."""
    stored = narratives.select(*keys)
    return mart.join(stored, list(keys), "left_anti").select(*schemas.MART_COLUMNS)


def next_batch(pending: DataFrame, n: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The first ``n`` pending rows by date, city, station and name (a top-n, not a full sort)."""
    return pending.orderBy(*BATCH_ORDER).limit(n)


def assign_batches(pending: DataFrame, n: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Number all pending rows in batch order and cut them into batches of ``n``.

    Adds ``batch_no`` (from 0) and ``position`` (1..n). One window, partitioned
    by (day, city), ranks each row and sizes its group. The first row of each
    group feeds a summary with one row per (day, city); running sums over it
    (within the day, then over one row per day, bounded by the days spanned)
    give each group's starting offset.

    The ranked rows are checkpointed (written below the session's checkpoint
    folder) because both the summary and the final join read them: the
    pending rows are computed and shuffled once.
    """
    group = ["observation_date", "city"]
    in_group = Window.partitionBy(*group)
    checkpoint_root(pending.sparkSession)
    ranked = (
        pending.withColumn(
            "_rank", F.row_number().over(in_group.orderBy("station_id", "station_name"))
        )
        .withColumn("_n", F.count(F.lit(1)).over(in_group))
        .checkpoint(eager=True)
    )
    sizes = ranked.where(F.col("_rank") == 1).select(*group, "_n")
    before = Window.unboundedPreceding
    in_day = Window.partitionBy("observation_date").orderBy("city").rowsBetween(before, -1)
    sizes = sizes.withColumn("_city_offset", F.coalesce(F.sum("_n").over(in_day), F.lit(0)))
    days = sizes.groupBy("observation_date").agg(F.sum("_n").alias("_day_n"))
    # One row per day: the running sum runs on a summary bounded by the date span.
    across_days = Window.orderBy("observation_date").rowsBetween(before, -1)
    days = days.withColumn("_day_offset", F.coalesce(F.sum("_day_n").over(across_days), F.lit(0)))
    offsets = sizes.join(days, "observation_date").select(
        *group, (F.col("_city_offset") + F.col("_day_offset")).alias("_offset")
    )
    rank = (F.col("_rank") + F.col("_offset")).cast("bigint")
    batch_no = F.floor((rank - 1) / F.lit(n)).cast("bigint")
    return (
        ranked.join(offsets, group)
        .withColumn("batch_no", batch_no)
        .withColumn("position", (rank - F.col("batch_no") * F.lit(n)).cast("int"))
        .select(*schemas.MART_COLUMNS, "batch_no", "position")
    )


def payload_json(df: DataFrame):
    """The JSON record sent to the model: keys, date as text, non-NULL measures only."""
    return F.to_json(
        F.struct(
            "city",
            "station_id",
            "station_name",
            F.date_format("observation_date", "yyyy-MM-dd").alias("observation_date"),
            *schemas.MEASURE_COLUMNS,
        ),
        {"ignoreNullFields": "true"},
    )


def narrative_payloads(pending: DataFrame) -> DataFrame:
    """One JSON payload per pending row; missing measures are left out, never null or zero."""
    return pending.select(*schemas.MART_KEYS, payload_json(pending).alias("payload"))


def narrative_prompts(batched: DataFrame, rules: str = PROMPT_RULES) -> DataFrame:
    """One prompt per batch: the writing rules, then each payload once in position order.

    Also returns the batch's requested keys in position order, so replies can
    be checked against exactly what was asked.
    """
    entries = F.array_sort(
        F.collect_list(
            F.struct(
                F.col("position"),
                payload_json(batched).alias("payload"),
                F.struct(
                    "city",
                    "station_id",
                    F.date_format("observation_date", "yyyy-MM-dd").alias("observation_date"),
                ).alias("key"),
            )
        )
    )
    grouped = batched.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_records"), entries.alias("_entries")
    )
    prompt = F.concat(
        F.lit(rules), F.array_join(F.transform("_entries", lambda e: e["payload"]), "\n")
    )
    return grouped.select(
        "batch_no",
        "n_records",
        prompt.alias("prompt"),
        F.transform("_entries", lambda e: e["key"]).alias("requested"),
    )


def repeated_narratives(narratives: DataFrame) -> DataFrame:
    """Narrative keys stored more than once, with how many texts and when."""
    return (
        narratives.groupBy(*NARRATIVE_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("narrative").alias("n_texts"),
            F.min("generated_at").alias("first_generated_at"),
            F.max("generated_at").alias("last_generated_at"),
        )
        .where(F.col("n_rows") > 1)
    )


def mart_with_narratives(mart: DataFrame, narratives: DataFrame) -> DataFrame:
    """Each mart row beside its latest stored narrative (matched on station and day).

    ``n_narratives`` counts stored non-NULL narratives; the shown one is the
    latest by ``generated_at``, ties broken by the smallest text.
    """
    latest_first = F.struct(
        F.expr("timestamp_ntz'1970-01-01 00:00:00' - generated_at").alias("t"),
        F.col("narrative").alias("n"),
        F.col("model_name").alias("m"),
    )
    stored = (
        narratives.where(F.col("narrative").isNotNull())
        .groupBy(*STATION_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_narratives"),
            F.min_by(F.struct("narrative", "model_name"), latest_first).alias("_chosen"),
        )
    )
    return mart.join(stored, list(STATION_KEY), "left").select(
        *schemas.MART_COLUMNS,
        F.coalesce("n_narratives", F.lit(0)).cast("bigint").alias("n_narratives"),
        F.col("_chosen.narrative").alias("narrative"),
        F.col("_chosen.model_name").alias("model_name"),
    )
