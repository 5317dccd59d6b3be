"""Daily weather set against the station's own earlier days of the same calendar month."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow import schemas
from meteoflow.session import default_parallelism

STATION = ("city", "station_id", "station_name")
# A task sorts the complete records of its stations.
STATIONS_PER_TASK = 20


def days_against_record(mart: DataFrame, first_day: dt.date, n_stations: int | None = None) -> DataFrame:
    """Each day from ``first_day`` on beside the station's days before it, of the same month.

    ``mart`` holds the reported days and the record together. Past days are counted by their
    rank: days and past days of a station and month are sorted by a measure, and a running
    count tells how many past ones are at least as extreme. Missing measures count nowhere.
    A group holds one station's days of one calendar month, about 31 per year of its record.
    ``n_stations``, about the number of stations in ``mart``, keeps tasks small however many
    there are.
    """
    if n_stations is not None:
        tasks = max(default_parallelism(mart.sparkSession), math.ceil(n_stations / STATIONS_PER_TASK))
        mart = mart.repartition(tasks, *STATION)
    past = F.col("observation_date") < F.lit(first_day)
    month = Window.partitionBy(*STATION, F.month("observation_date"))

    def normal(measure: str) -> Column:
        return F.avg(F.when(past, F.col(measure))).over(month)

    def as_extreme(measure: str, order: Column) -> Column:
        # The frame ends with the day's equals, so ties are counted.
        up_to_day = month.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.when(F.col(measure).isNotNull(), F.count_if(past & F.col(measure).isNotNull()).over(up_to_day))

    return mart.select(
        *schemas.MART_KEYS,
        F.count_if(past).over(month).alias("n_past_days"),
        normal("tmax_c").alias("normal_tmax_c"),
        normal("tmin_c").alias("normal_tmin_c"),
        normal("precipitation_mm").alias("normal_precipitation_mm"),
        as_extreme("tmax_c", F.desc_nulls_last("tmax_c")).alias("n_as_hot"),
        as_extreme("tmin_c", F.asc_nulls_last("tmin_c")).alias("n_as_cold"),
        as_extreme("precipitation_mm", F.desc_nulls_last("precipitation_mm")).alias("n_as_wet"),
    ).where(~past)
