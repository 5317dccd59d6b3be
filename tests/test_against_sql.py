"""Each job matches its expected-result SQL, run by DuckDB over the same input tables."""

from __future__ import annotations

import pytest

from meteoflow import jobs, sql
from tests.conftest import assert_same_rows, duckdb_rows

CASES = {
    "union_station_files": sql.UNION_STATION_FILES,
    "scan_observations": sql.SCAN_OBSERVATIONS,
    "date_window": sql.DATE_WINDOW,
    "type_observations": sql.TYPE_OBSERVATIONS,
    "observation_rejects": sql.OBSERVATION_REJECTS,
    "file_station_mismatch": sql.FILE_STATION_MISMATCH,
    "scan_stations": sql.SCAN_STATIONS,
    "scan_inventory": sql.SCAN_INVENTORY,
    "scan_countries": sql.SCAN_COUNTRIES,
    "stg_observations": sql.STG_OBSERVATIONS,
    "stg_stations": sql.STG_STATIONS,
    "stg_inventory": sql.STG_INVENTORY,
    "stg_configured_stations": sql.STG_CONFIGURED_STATIONS,
    "check_accepted_flags": sql.CHECK_ACCEPTED_FLAGS,
    "check_inventory_ranges": sql.CHECK_INVENTORY_RANGES,
    "check_station_coordinates": sql.CHECK_STATION_COORDINATES,
    "missing_source_files": sql.MISSING_SOURCE_FILES,
    "repeated_narratives": sql.REPEATED_NARRATIVES,
    "load_raw_tables": sql.LOAD_RAW_TABLES,
    "full_refresh_sink": sql.TYPE_OBSERVATIONS,
    "ensure_table": sql.STORED_NARRATIVE_LOG,
    "station_day_history": sql.STATION_DAY_HISTORY,
    "narrative_freshness": sql.NARRATIVE_FRESHNESS,
    "days_against_record": sql.DAYS_AGAINST_RECORD,
    "substitute_stations": sql.SUBSTITUTE_STATIONS,
    "reporting_gaps": sql.REPORTING_GAPS,
    "suspect_measures": sql.SUSPECT_MEASURES,
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, data_root, folder_name, name):
    folder = str(data_root / folder_name)
    columns, rows = duckdb_rows(folder, CASES[name])
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, columns, rows)
