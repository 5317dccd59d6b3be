-- Expected-result definitions of the raw and staging relations in
-- DuckDB SQL over the landed input tables, used to test the Spark jobs.
-- Queries append one final SELECT to this WITH chain; unused parts are skipped.
WITH
obs_lines AS (
    SELECT r.source_file, r.line
    FROM reading_lines r
    JOIN watch_list w ON r.source_file = w.station_id || '.csv.gz'
),
obs_fields AS (
    SELECT source_file, line, len(f) AS n_fields,
           f[1] AS f_station_id, f[2] AS f_date, f[3] AS f_element, f[4] AS f_value,
           f[5] AS f_mflag, f[6] AS f_qflag, f[7] AS f_sflag, f[8] AS f_obs_time
    FROM (SELECT source_file, line, string_split(line, ',') AS f FROM obs_lines)
),
obs_parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f_date, '[0-9]{8}')
                THEN CAST(try_strptime(f_date, '%Y%m%d') AS DATE) END AS obs_date,
           CASE WHEN regexp_full_match(f_value, '\s*[+-]?[0-9]+\s*')
                THEN TRY_CAST(regexp_extract(f_value, '[+-]?[0-9]+') AS BIGINT) END AS obs_value
    FROM obs_fields
),
obs_classified AS (
    SELECT *,
           CASE WHEN obs_date IS NULL THEN 'bad_date'
                WHEN obs_date < DATE '2024-01-01' OR obs_date > DATE '2025-12-31' THEN 'outside_window'
                WHEN n_fields < 8 THEN 'short_line'
                WHEN obs_value IS NULL THEN 'bad_value'
                ELSE 'typed' END AS status
    FROM obs_parsed
),
raw_observations AS (
    SELECT f_station_id AS station_id, obs_date AS date, f_element AS element, obs_value AS value,
           NULLIF(f_mflag, '') AS mflag, NULLIF(f_qflag, '') AS qflag,
           NULLIF(f_sflag, '') AS sflag, NULLIF(f_obs_time, '') AS obs_time
    FROM obs_classified
    WHERE status = 'typed'
),
raw_stations AS (
    SELECT regexp_replace(substring(line, 1, 11), '^\s+|\s+$', '', 'g') AS station_id,
           regexp_replace(substring(line, 13, 8), '^\s+|\s+$', '', 'g') AS latitude,
           regexp_replace(substring(line, 22, 9), '^\s+|\s+$', '', 'g') AS longitude,
           regexp_replace(substring(line, 32, 6), '^\s+|\s+$', '', 'g') AS elevation,
           regexp_replace(substring(line, 39, 2), '^\s+|\s+$', '', 'g') AS state,
           regexp_replace(substring(line, 42, 30), '^\s+|\s+$', '', 'g') AS station_name,
           regexp_replace(substring(line, 73, 3), '^\s+|\s+$', '', 'g') AS gsn_flag,
           regexp_replace(substring(line, 77, 3), '^\s+|\s+$', '', 'g') AS hcn_crn_flag,
           regexp_replace(substring(line, 81, 5), '^\s+|\s+$', '', 'g') AS wmo_id
    FROM station_lines
),
raw_inventory AS (
    SELECT regexp_replace(substring(line, 1, 11), '^\s+|\s+$', '', 'g') AS station_id,
           regexp_replace(substring(line, 13, 8), '^\s+|\s+$', '', 'g') AS latitude,
           regexp_replace(substring(line, 22, 9), '^\s+|\s+$', '', 'g') AS longitude,
           regexp_replace(substring(line, 32, 4), '^\s+|\s+$', '', 'g') AS element,
           regexp_replace(substring(line, 37, 4), '^\s+|\s+$', '', 'g') AS first_year,
           regexp_replace(substring(line, 42, 4), '^\s+|\s+$', '', 'g') AS last_year
    FROM inventory_lines
),
raw_countries AS (
    SELECT regexp_replace(substring(line, 1, 2), '^\s+|\s+$', '', 'g') AS country_code,
           regexp_replace(substring(line, 4), '^\s+|\s+$', '', 'g') AS country_name
    FROM country_lines
),
stg_observations AS (
    SELECT trim(station_id) AS station_id,
           date AS observation_date,
           NULLIF(trim(element), '') AS element,
           TRY_CAST(value AS INTEGER) AS raw_value,
           NULLIF(trim(mflag), '') AS measurement_flag,
           NULLIF(trim(qflag), '') AS quality_flag,
           NULLIF(trim(sflag), '') AS source_flag,
           NULLIF(trim(obs_time), '') AS observation_time
    FROM raw_observations
),
stg_stations AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
           CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
           CASE WHEN regexp_full_match(elevation, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(elevation AS DOUBLE) END AS elevation,
           NULLIF(state, '') AS province,
           station_name,
           NULLIF(gsn_flag, '') AS gsn_flag,
           NULLIF(hcn_crn_flag, '') AS hcn_crn_flag,
           NULLIF(wmo_id, '') AS wmo_id
    FROM raw_stations
),
stg_inventory AS (
    SELECT station_id,
           CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
           CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
           element,
           CASE WHEN regexp_full_match(first_year, '[+-]?[0-9]+')
                THEN TRY_CAST(first_year AS INTEGER) END AS first_year,
           CASE WHEN regexp_full_match(last_year, '[+-]?[0-9]+')
                THEN TRY_CAST(last_year AS INTEGER) END AS last_year
    FROM raw_inventory
),
stg_configured_stations AS (
    SELECT city, station_id FROM watch_list
)
