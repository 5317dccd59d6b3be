"""How station days changed as observation lines arrived in successive loads.

The first load is known by a NULL ``loaded_at``; every later one by its time. The mart keeps
the largest valid value, so a value can only rise from load to load, and what a load changed
is where the running maximum rises. All loads are compared in one pass, whatever their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.operators.marts import measure_aggregates

STATION_DAY = ("station_id", "observation_date")


def load_numbers(later_lines: DataFrame) -> DataFrame:
    """The loads after the first in time order: ``loaded_at`` and ``load_number`` from 1."""
    # One row per load, so a single task orders them.
    in_time = Window.orderBy("loaded_at")
    return later_lines.select("loaded_at").distinct().withColumn("load_number", F.row_number().over(in_time))


def station_day_history(valid: DataFrame, numbers: DataFrame) -> DataFrame:
    """The values that each station, day and element took in each load that has it.

    ``valid`` holds valid observations with their ``loaded_at``. ``previous_value`` is the
    largest value of all earlier loads, ``settled_value`` the largest with this load.
    """
    key = (*STATION_DAY, "element")
    per_load = valid.groupBy(*key, "loaded_at").agg(
        F.count_distinct("raw_value").alias("n_values"),
        F.min("raw_value").alias("min_raw_value"),
        F.max("raw_value").alias("max_raw_value"),
    )
    earlier = (
        Window.partitionBy(*key).orderBy(F.asc_nulls_first("loaded_at")).rowsBetween(Window.unboundedPreceding, -1)
    )
    settled = per_load.withColumn("previous_value", F.max("max_raw_value").over(earlier))
    return settled.join(numbers, "loaded_at", "left").select(
        *key,
        F.coalesce("load_number", F.lit(0)).alias("load_number"),
        "loaded_at",
        "n_values",
        "min_raw_value",
        "max_raw_value",
        "previous_value",
        F.greatest("previous_value", "max_raw_value").alias("settled_value"),
    )


def changes_by_load(per_load: DataFrame, key: Sequence[str]) -> DataFrame:
    """The later loads that changed a row of the mart, with what they changed.

    ``per_load`` holds the measures of each ``key`` and load. ``measures`` names those that the
    load raised or supplied, and ``created`` tells whether the row is new with it.
    """
    in_time = Window.partitionBy(*key).orderBy(F.asc_nulls_first("loaded_at"))
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    raised = [
        F.when(F.col(c) > F.coalesce(F.max(c).over(earlier), F.lit(float("-inf"))), F.lit(c))
        for c in schemas.MEASURE_COLUMNS
    ]
    return per_load.select(
        *key,
        "loaded_at",
        F.array_compact(F.array(*raised)).alias("measures"),
        (F.row_number().over(in_time) == 1).alias("created"),
    ).where(F.col("loaded_at").isNotNull() & (F.col("created") | (F.size("measures") > 0)))


def measure_changes(valid: DataFrame) -> DataFrame:
    """Per station day, the later loads that changed its mart row: ``loaded_at`` and ``measures``.

    A load that only creates the row, with no measure, counts with an empty list.
    """
    per_load = valid.groupBy(*STATION_DAY, "loaded_at").agg(*measure_aggregates())
    changes = changes_by_load(per_load, STATION_DAY)
    # At most one entry per load.
    return changes.groupBy(*STATION_DAY).agg(F.collect_list(F.struct("loaded_at", "measures")).alias("changes"))


def narrative_freshness(narrative_log: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored narratives whose mart row changed after they were generated.

    ``changes`` come from :func:`measure_changes`. Repeated narratives each count; the city
    is not compared. ``changed_measures`` follow the order of the mart's columns.
    """
    later = F.filter("changes", lambda change: change["loaded_at"] > F.col("generated_at"))
    stale = (
        narrative_log.where(F.col("narrative").isNotNull())
        .join(changes, list(STATION_DAY))
        .withColumn("later", later)
        .where(F.size("later") > 0)
    )
    changed = F.flatten(F.transform("later", lambda change: change["measures"]))
    return stale.select(
        "city",
        *STATION_DAY,
        "model_name",
        "generated_at",
        F.array_intersect(F.array(*map(F.lit, schemas.MEASURE_COLUMNS)), changed).alias("changed_measures"),
        F.array_min(F.transform("later", lambda change: change["loaded_at"])).alias("first_changed_at"),
    )
