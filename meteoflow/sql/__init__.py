"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each statement runs over the landed input tables registered as views under
their table names. They exist to test the Spark jobs against an independent
formulation; the jobs themselves never run them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

WEATHER_CHAIN = (_HERE / "weather_chain.sql").read_text()


def over_chain(select_sql: str) -> str:
    """A complete statement: the relation chain followed by ``select_sql``."""
    return f"{WEATHER_CHAIN}\n{select_sql}"


ALL_LOADS = (_HERE / "all_loads.sql").read_text()


def over_all_loads(select_sql: str) -> str:
    """A complete statement over the relation chain and the valid values of all loads."""
    return f"{WEATHER_CHAIN},\n{ALL_LOADS}\n{select_sql}"


def _relation(name: str) -> str:
    return over_chain(f"SELECT * FROM {name}")


# Observation lines, their classification and typing.
UNION_STATION_FILES = _relation("obs_lines")
SCAN_OBSERVATIONS = over_chain(
    "SELECT source_file, f_station_id AS station_id, f_date AS date, f_element AS element, "
    "f_value AS value, f_mflag AS mflag, f_qflag AS qflag, f_sflag AS sflag, "
    "f_obs_time AS obs_time, CAST(n_fields AS INTEGER) AS n_fields FROM obs_fields"
)
DATE_WINDOW = over_chain(
    "SELECT source_file, line, obs_date AS observation_date FROM obs_classified "
    "WHERE status IN ('typed', 'short_line', 'bad_value')"
)
TYPE_OBSERVATIONS = _relation("raw_observations")
OBSERVATION_REJECTS = over_chain(
    "SELECT source_file, line, status AS reason FROM obs_classified "
    "WHERE status IN ('bad_date', 'short_line', 'bad_value')"
)
FILE_STATION_MISMATCH = over_chain(
    "SELECT source_file, trim(f_station_id) AS station_id, count(*) AS n_lines, "
    "min(f_date) AS first_date, max(f_date) AS last_date FROM obs_fields "
    "WHERE trim(f_station_id) <> left(source_file, length(source_file) - 7) "
    "GROUP BY source_file, trim(f_station_id)"
)

# Fixed-width lists.
SCAN_STATIONS = _relation("raw_stations")
SCAN_INVENTORY = _relation("raw_inventory")
SCAN_COUNTRIES = _relation("raw_countries")

# Staging relations.
STG_OBSERVATIONS = _relation("stg_observations")
STG_STATIONS = _relation("stg_stations")
STG_INVENTORY = _relation("stg_inventory")
STG_CONFIGURED_STATIONS = _relation("stg_configured_stations")

# Data checks.
CHECK_ACCEPTED_FLAGS = over_chain(
    "SELECT quality_flag, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations "
    "FROM stg_observations WHERE quality_flag IS NOT NULL "
    "AND quality_flag NOT IN (SELECT quality_flag FROM flag_codes) GROUP BY quality_flag"
)
CHECK_INVENTORY_RANGES = over_chain(
    "SELECT *, CASE WHEN first_year IS NULL OR last_year IS NULL THEN 'null_year' "
    "ELSE 'reversed_range' END AS reason FROM stg_inventory "
    "WHERE first_year IS NULL OR last_year IS NULL OR first_year > last_year"
)
CHECK_STATION_COORDINATES = over_chain(
    "SELECT station_id, latitude, longitude, CASE WHEN latitude IS NULL OR longitude IS NULL "
    "THEN 'missing' ELSE 'out_of_range' END AS reason FROM stg_stations "
    "WHERE latitude IS NULL OR longitude IS NULL OR latitude NOT BETWEEN -90 AND 90 "
    "OR longitude NOT BETWEEN -180 AND 180"
)

# Diagnostics.
MISSING_SOURCE_FILES = (
    "WITH needed AS ("
    "SELECT DISTINCT station_id || '.csv.gz' AS file_name, 'station' AS kind FROM watch_list "
    "UNION ALL SELECT * FROM (VALUES ('station-list.txt', 'shared'), "
    "('station-inventory.txt', 'shared'), ('country-list.txt', 'shared'), "
    "('format-notes.txt', 'shared')) AS t(file_name, kind)) "
    "SELECT file_name, kind FROM needed n WHERE NOT EXISTS ("
    "SELECT 1 FROM landed_files l WHERE ends_with(l.path, '/' || n.file_name))"
)

# Narratives.
REPEATED_NARRATIVES = (
    "SELECT city, station_id, observation_date, count(*) AS n_rows, "
    "count(DISTINCT narrative) AS n_texts, min(generated_at) AS first_generated_at, "
    "max(generated_at) AS last_generated_at FROM narrative_log "
    "GROUP BY city, station_id, observation_date HAVING count(*) > 1"
)

# Stored tables: what a load, build or refresh leaves behind.
_RAW_TABLES = (
    ("raw_observations", "raw_observations"),
    ("raw_stations", "raw_stations"),
    ("raw_inventory", "raw_inventory"),
    ("raw_countries", "raw_countries"),
    ("configured_stations", "watch_list"),
    ("element_metadata", "element_codes"),
    ("quality_flag_metadata", "flag_codes"),
)
LOAD_RAW_TABLES = over_chain(
    " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {source}"
        for name, source in _RAW_TABLES
    )
)
STORED_NARRATIVE_LOG = "SELECT * FROM narrative_log"

# Later loads, the station record and substitutes.
_IN_WINDOW = "observation_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'"
STATION_DAY_HISTORY = over_all_loads(
    "SELECT station_id, observation_date, element, load_number, loaded_at, "
    "count(DISTINCT raw_value) AS n_values, min(raw_value) AS min_raw_value, max(raw_value) AS max_raw_value, "
    "(SELECT max(raw_value) FROM valid_values e WHERE e.station_id = v.station_id AND e.element = v.element "
    "AND e.observation_date = v.observation_date AND e.load_number < v.load_number) AS previous_value, "
    "(SELECT max(raw_value) FROM valid_values e WHERE e.station_id = v.station_id AND e.element = v.element "
    "AND e.observation_date = v.observation_date AND e.load_number <= v.load_number) AS settled_value "
    f"FROM valid_values v WHERE {_IN_WINDOW} GROUP BY ALL"
)
NARRATIVE_FRESHNESS = over_all_loads(
    ", n AS (SELECT *, row_number() OVER () AS id FROM narrative_log WHERE narrative IS NOT NULL), "
    "m AS (SELECT * FROM (VALUES (1, 'TMAX', 'tmax_c'), (2, 'TMIN', 'tmin_c'), (3, 'TAVG', 'tavg_c'), "
    "(4, 'PRCP', 'precipitation_mm'), (5, 'SNOW', 'snowfall_mm'), (6, 'SNWD', 'snow_depth_mm'), "
    "(7, 'AWND', 'avg_wind_speed_ms')) AS t(place, element, measure)), "
    # What each narrative's mart row held when the narrative was generated, per measure.
    "held AS (SELECT id, element, max(amount) AS amount FROM n JOIN valid_values v USING (station_id, observation_date) "
    "WHERE loaded_at IS NULL OR loaded_at <= generated_at GROUP BY id, element), "
    "changed AS (SELECT id, place, measure, min(loaded_at) AS first_at FROM n JOIN valid_values v USING (station_id, observation_date) "
    "JOIN m USING (element) LEFT JOIN held h USING (id, element) "
    "WHERE loaded_at > generated_at AND (v.amount > h.amount OR (h.amount IS NULL AND v.amount IS NOT NULL)) "
    "GROUP BY id, place, measure "
    "UNION ALL SELECT id, 0, NULL, min(loaded_at) FROM n JOIN valid_values USING (station_id, observation_date) "
    "WHERE id NOT IN (SELECT id FROM held) GROUP BY id) "
    "SELECT city, station_id, observation_date, model_name, generated_at, "
    "coalesce(list(measure ORDER BY place) FILTER (WHERE measure IS NOT NULL), []) AS changed_measures, min(first_at) AS first_changed_at "
    f"FROM n JOIN changed USING (id) WHERE {_IN_WINDOW} "
    "GROUP BY id, city, station_id, observation_date, model_name, generated_at"
)
DAYS_AGAINST_RECORD = over_all_loads(
    ", days AS (SELECT city, station_id, station_name, observation_date, "
    "max(amount) FILTER (WHERE element = 'TMAX') AS hot, max(amount) FILTER (WHERE element = 'TMIN') AS cold, "
    "max(amount) FILTER (WHERE element = 'PRCP') AS wet FROM valid_values "
    "JOIN watch_list USING (station_id) JOIN stg_stations USING (station_id) "
    "WHERE load_number = 0 AND observation_date <= DATE '2025-12-31' GROUP BY ALL) "
    "SELECT d.city, d.station_id, d.station_name, d.observation_date, count(p.observation_date) AS n_past_days, "
    "avg(p.hot) AS normal_tmax_c, avg(p.cold) AS normal_tmin_c, avg(p.wet) AS normal_precipitation_mm, "
    "CASE WHEN d.hot IS NOT NULL THEN count(*) FILTER (WHERE p.hot >= d.hot) END AS n_as_hot, "
    "CASE WHEN d.cold IS NOT NULL THEN count(*) FILTER (WHERE p.cold <= d.cold) END AS n_as_cold, "
    "CASE WHEN d.wet IS NOT NULL THEN count(*) FILTER (WHERE p.wet >= d.wet) END AS n_as_wet "
    "FROM days d LEFT JOIN days p ON p.city = d.city AND p.station_id = d.station_id "
    "AND p.station_name = d.station_name AND month(p.observation_date) = month(d.observation_date) "
    "AND p.observation_date < DATE '2024-01-01' WHERE d.observation_date >= DATE '2024-01-01' "
    "GROUP BY d.city, d.station_id, d.station_name, d.observation_date, d.hot, d.cold, d.wet"
)
SUBSTITUTE_STATIONS = over_chain(
    ", covers AS (SELECT DISTINCT station_id, element FROM stg_inventory WHERE first_year <= 2024 AND last_year >= 2025), "
    "places AS (SELECT DISTINCT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stg_stations "
    "WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180), "
    "wanted AS (SELECT station_id, lat, lon, element FROM places, (SELECT DISTINCT element FROM element_codes) "
    "WHERE station_id IN (SELECT station_id FROM watch_list) AND (station_id, element) NOT IN (SELECT (station_id, element) FROM covers)), "
    "pairs AS (SELECT w.station_id, w.element, p.station_id AS substitute_id, 12742 * asin(sqrt(least(1, "
    "pow(sin((p.lat - w.lat) / 2), 2) + cos(w.lat) * cos(p.lat) * pow(sin((p.lon - w.lon) / 2), 2)))) AS distance_km "
    "FROM wanted w LEFT JOIN (covers JOIN places USING (station_id)) p ON p.element = w.element) "
    "SELECT station_id, element, arg_min(substitute_id, (distance_km, substitute_id)) AS substitute_id, "
    "min(distance_km) AS distance_km FROM pairs GROUP BY station_id, element"
)
REPORTING_GAPS = over_all_loads(
    ", m AS (SELECT * FROM (VALUES ('TMAX', 'tmax_c'), ('TMIN', 'tmin_c'), ('TAVG', 'tavg_c'), ('PRCP', 'precipitation_mm'), "
    "('SNOW', 'snowfall_mm'), ('SNWD', 'snow_depth_mm'), ('AWND', 'avg_wind_speed_ms')) AS t(element, measure)), "
    "days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day), "
    "missing AS (SELECT w.station_id, m.measure, day, (w.station_id, element, day) IN "
    "(SELECT (station_id, element, observation_date) FROM stg_observations WHERE element IS NOT NULL) AS unused "
    "FROM (SELECT DISTINCT station_id FROM watch_list) w, m, days WHERE (w.station_id, element, day) NOT IN "
    "(SELECT (station_id, element, observation_date) FROM valid_values "
    "WHERE load_number = 0 AND amount IS NOT NULL AND observation_date IS NOT NULL)), "
    "runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id, measure ORDER BY day) AS INTEGER) AS run FROM missing) "
    "SELECT station_id, measure, min(day) AS first_date, max(day) AS last_date, count(*) AS n_days, "
    "count(*) FILTER (WHERE unused) AS n_unused_days FROM runs GROUP BY station_id, measure, run"
)
SUSPECT_MEASURES = over_all_loads(
    ", days AS (SELECT station_id, observation_date AS day, max(amount) FILTER (WHERE element = 'TMAX') AS high, "
    "max(amount) FILTER (WHERE element = 'TMIN') AS low, max(amount) FILTER (WHERE element = 'SNOW') AS snow "
    f"FROM valid_values WHERE load_number = 0 AND {_IN_WINDOW} GROUP BY ALL), "
    "temps AS (SELECT station_id, day, measure, amount, CAST(round(amount * 10) AS BIGINT) AS tenths FROM ("
    "SELECT station_id, day, 'tmax_c' AS measure, high AS amount FROM days UNION ALL SELECT station_id, day, 'tmin_c', low FROM days) "
    "WHERE amount IS NOT NULL), "
    "placed AS (SELECT *, row_number() OVER (PARTITION BY station_id, measure ORDER BY day) "
    "- row_number() OVER (PARTITION BY station_id, measure, tenths ORDER BY day) AS stretch FROM temps) "
    "SELECT station_id, day AS observation_date, 'tmin_c' AS measure, 'low_above_high' AS problem, low AS value "
    "FROM days WHERE round(low * 10) > round(high * 10) "
    "UNION ALL SELECT station_id, day, 'snowfall_mm', 'warm_snow', snow FROM days WHERE snow > 0 AND round(low * 10) >= 70 "
    "UNION ALL SELECT t.station_id, t.day, t.measure, 'spike', t.amount FROM temps t "
    "JOIN temps b ON b.station_id = t.station_id AND b.measure = t.measure AND b.day = t.day - 1 "
    "JOIN temps a ON a.station_id = t.station_id AND a.measure = t.measure AND a.day = t.day + 1 "
    "WHERE (t.tenths - b.tenths >= 250 AND t.tenths - a.tenths >= 250) OR (b.tenths - t.tenths >= 250 AND a.tenths - t.tenths >= 250) "
    "UNION ALL SELECT station_id, day, measure, 'stuck', amount FROM placed "
    "QUALIFY count(*) OVER (PARTITION BY station_id, measure, tenths, stretch) >= 20"
)
