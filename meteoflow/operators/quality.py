"""Declarative data checks and the report that gates narrative generation.

A check selects offending rows and passes when it selects none. All checks on
one relation are fused into a single aggregation, so each relation is read
once per report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow import schemas

# Columns every relation declares as never NULL, as (relation, column).
NOT_NULL_CHECKS = (
    ("stg_observations", "station_id"),
    ("stg_observations", "observation_date"),
    ("stg_observations", "element"),
    ("stg_stations", "station_id"),
    ("stg_inventory", "station_id"),
    ("stg_inventory", "element"),
    ("stg_configured_stations", "city"),
    ("stg_configured_stations", "station_id"),
    ("int_target_stations", "city"),
    ("int_target_stations", "station_id"),
    ("int_target_stations", "station_name"),
    ("int_station_elements", "station_id"),
    ("int_station_elements", "element"),
    ("int_weather_observations", "city"),
    ("int_weather_observations", "station_id"),
    ("int_weather_observations", "observation_date"),
    ("int_weather_observations", "element"),
    ("int_weather_observations", "raw_value"),
    ("int_weather_observations", "is_quality_valid"),
    ("mart_daily_weather", "city"),
    ("mart_daily_weather", "station_id"),
    ("mart_daily_weather", "observation_date"),
)

# Columns declared unique, as (relation, column).
UNIQUE_CHECKS = (
    ("stg_stations", "station_id"),
    ("stg_configured_stations", "station_id"),
    ("int_target_stations", "station_id"),
)

# Domain checks on the intermediate observations, as (check name, column).
DOMAIN_CHECKS = (
    ("temperature_range", "normalized_value"),
    ("non_negative", "normalized_value"),
)
DOMAIN_RELATION = "int_weather_observations"
MART_RELATION = "mart_daily_weather"


class QualityGateError(RuntimeError):
    """Raised when a data check fails and later stages must not run."""


def temperature_violation() -> Column:
    low, high = schemas.TEMPERATURE_RANGE_C
    value = F.col("normalized_value")
    return F.col("element").isin(*schemas.TEMPERATURE_ELEMENTS) & ((value < low) | (value > high))


def negative_violation() -> Column:
    return F.col("element").isin(*schemas.NON_NEGATIVE_ELEMENTS) & (F.col("normalized_value") < 0)


def check_temperature_range(weather_observations: DataFrame) -> DataFrame:
    """Temperature rows outside -80..60 degrees Celsius, flagged rows included."""
    return weather_observations.where(temperature_violation())


def check_non_negative(weather_observations: DataFrame) -> DataFrame:
    """Precipitation, snowfall or snow depth rows below zero, flagged rows included."""
    return weather_observations.where(negative_violation())


@dataclass(frozen=True)
class _Count:
    check_name: str
    column_name: str
    condition: Column


def _relation_counts(relation: str) -> list[_Count]:
    counts = [
        _Count("not_null", column, F.col(column).isNull())
        for rel, column in NOT_NULL_CHECKS
        if rel == relation
    ]
    if relation == DOMAIN_RELATION:
        counts.append(_Count("temperature_range", "normalized_value", temperature_violation()))
        counts.append(_Count("non_negative", "normalized_value", negative_violation()))
    return counts


def _fused_counts(relation: str, df: DataFrame) -> DataFrame:
    """One aggregation over ``df`` giving one row per check on it."""
    counts = _relation_counts(relation)
    aggregated = df.agg(
        *[F.count_if(c.condition).alias(f"_c{i}") for i, c in enumerate(counts)]
    )
    return aggregated.select(F.inline(_entries(relation, counts, "_c")))


def _observation_and_mart_counts(weather_observations: DataFrame) -> DataFrame:
    """The checks on the intermediate observations and on the mart that they give, in one pass.

    Observations are grouped as for the mart; a group with a valid row is a row of the mart.
    """
    own, marts = _relation_counts(DOMAIN_RELATION), _relation_counts(MART_RELATION)
    groups = weather_observations.groupBy(*schemas.MART_KEYS).agg(
        *[F.count_if(c.condition).alias(f"_n{i}") for i, c in enumerate(own)],
        F.max("is_quality_valid").alias("_in_mart"),
    )
    totals = groups.agg(
        *[F.coalesce(F.sum(f"_n{i}"), F.lit(0)).alias(f"_c{i}") for i in range(len(own))],
        *[F.count_if(F.col("_in_mart") & c.condition).alias(f"_m{i}") for i, c in enumerate(marts)],
    )
    entries = F.concat(_entries(DOMAIN_RELATION, own, "_c"), _entries(MART_RELATION, marts, "_m"))
    return totals.select(F.inline(entries))


def _entries(relation: str, counts: list[_Count], prefix: str) -> Column:
    """One record per check from the columns ``prefix`` with the check's number."""
    return F.array(
        *[
            F.struct(
                F.lit(relation).alias("relation"),
                F.lit(c.check_name).alias("check_name"),
                F.lit(c.column_name).alias("column_name"),
                F.col(f"{prefix}{i}").cast("bigint").alias("failures"),
            )
            for i, c in enumerate(counts)
        ]
    )


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique(relations: dict[str, DataFrame]) -> DataFrame:
    """Repeated station ids in the relations that declare them unique."""
    parts = [
        repeated_values(relations[rel], column).select(
            F.lit(rel).alias("relation"), "value", "occurrences"
        )
        for rel, column in UNIQUE_CHECKS
    ]
    return _union_all(parts)


def check_not_null(relations: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of the 22 declared never-NULL columns."""
    return quality_report(relations).where(F.col("check_name") == "not_null").select(
        "relation", "column_name", "failures"
    )


def quality_report(relations: dict[str, DataFrame]) -> DataFrame:
    """All 27 checks: relation, check_name, column_name, failures, passed.

    ``relations`` maps the staging, intermediate and mart names to DataFrames;
    pass stored tables to avoid recomputing the chain for every relation. Without
    the mart, its rows are counted together with the observations it comes from.
    """
    order = []
    for rel, _ in NOT_NULL_CHECKS:
        if rel not in order:
            order.append(rel)
    if MART_RELATION in relations:
        parts = [_fused_counts(rel, relations[rel]) for rel in order]
    else:
        parts = [_fused_counts(rel, relations[rel]) for rel in order if rel not in (DOMAIN_RELATION, MART_RELATION)]
        parts.append(_observation_and_mart_counts(relations[DOMAIN_RELATION]))
    for rel, column in UNIQUE_CHECKS:
        parts.append(
            repeated_values(relations[rel], column).agg(
                F.lit(rel).alias("relation"),
                F.lit("unique").alias("check_name"),
                F.lit(column).alias("column_name"),
                F.count(F.lit(1)).cast("bigint").alias("failures"),
            )
        )
    report = _union_all(parts)
    return report.withColumn("passed", F.col("failures") == 0)


def require_passed(report_rows) -> None:
    """Raise :class:`QualityGateError` when any check in the collected report failed."""
    failed = [r for r in report_rows if not r["passed"]]
    if failed:
        shown = ", ".join(f"{r['relation']}.{r['column_name']} {r['check_name']}={r['failures']}" for r in failed)
        raise QualityGateError(f"{len(failed)} data checks failed: {shown}")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
