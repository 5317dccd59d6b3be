"""Stretches of days on which a configured station has no value for a measure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow import schemas


def reporting_gaps(
    configured: DataFrame,
    mart: DataFrame,
    stg_observations: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Every longest run of days from ``start_date`` to ``end_date`` without a measure.

    One row per configured station, measure and gap. ``n_unused_days`` counts its days with
    an observation that did not reach the mart, so that values never delivered can be told
    from values not used. Only days with a value or an observation are looked at: a gap lies
    between two days with a value, or between one and an end of the window.
    """
    columns = F.create_map(*[F.lit(x) for pair in schemas.MEASURES for x in pair])
    measures = F.explode(F.array(*map(F.lit, schemas.MEASURE_COLUMNS))).alias("measure")
    present = mart.select(
        "station_id",
        "observation_date",
        F.explode(F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in schemas.MEASURE_COLUMNS]))).alias("measure"),
        F.lit(True).alias("has_value"),
    )
    delivered = stg_observations.select(
        "station_id", "observation_date", F.try_element_at(columns, F.col("element")).alias("measure"), F.lit(False).alias("has_value")
    ).where("measure is not null")
    stations = configured.select("station_id").distinct()
    days = (
        present.unionByName(delivered)
        .join(stations, "station_id", "left_semi")
        .groupBy("station_id", "measure", "observation_date")
        .agg(F.max("has_value").alias("has_value"))
    )
    # The days before and after the window end its first and last gap.
    outside = [F.lit(d.isoformat()).cast("date") for d in (start_date - dt.timedelta(1), end_date + dt.timedelta(1))]
    ends = stations.select("station_id", measures).select(
        "station_id", "measure", F.explode(F.array(*outside)).alias("observation_date"), F.lit(True).alias("has_value")
    )
    in_time = Window.partitionBy("station_id", "measure").orderBy("observation_date")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unused = F.count_if(~F.col("has_value")).over(so_far).alias("unused")
    with_value = days.unionByName(ends).select("*", unused).where("has_value")
    last, before = F.lag("observation_date").over(in_time), F.lag("unused").over(in_time)
    return (
        with_value.select(
            "station_id",
            "measure",
            F.date_add(last, 1).alias("first_date"),
            F.date_sub("observation_date", 1).alias("last_date"),
            (F.col("unused") - before).alias("n_unused_days"),
        )
        .where("first_date <= last_date")
        .withColumn("n_days", (F.datediff("last_date", "first_date") + 1).cast("long"))
        .select("station_id", "measure", "first_date", "last_date", "n_days", "n_unused_days")
    )
