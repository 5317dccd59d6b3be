-- Valid observations of all loads and of any date, in DuckDB SQL. Continues the relation
-- chain of weather_chain.sql; used to test the jobs that compare loads, days and stations.
load_numbers AS (
    SELECT loaded_at, CAST(row_number() OVER (ORDER BY loaded_at) AS INTEGER) AS load_number
    FROM (SELECT DISTINCT loaded_at FROM later_lines)
),
loaded_lines AS (
    SELECT source_file, string_split(line, ',') AS f, CAST(NULL AS TIMESTAMP) AS loaded_at, 0 AS load_number
    FROM reading_lines
    UNION ALL
    SELECT source_file, string_split(line, ','), loaded_at, load_number
    FROM later_lines JOIN load_numbers USING (loaded_at)
),
loaded_values AS (
    SELECT trim(f[1]) AS station_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]{8}')
                THEN CAST(try_strptime(f[2], '%Y%m%d') AS DATE) END AS observation_date,
           NULLIF(trim(f[3]), '') AS element,
           TRY_CAST(regexp_extract(f[4], '[+-]?[0-9]+') AS INTEGER) AS raw_value,
           loaded_at, load_number
    FROM loaded_lines
    WHERE source_file IN (SELECT station_id || '.csv.gz' FROM watch_list)
      AND len(f) >= 8 AND trim(f[6]) = '' AND regexp_full_match(f[4], '\s*[+-]?[0-9]+\s*')
),
valid_values AS (
    SELECT v.*, raw_value * scale_factor AS amount
    FROM loaded_values v LEFT JOIN element_codes USING (element)
    WHERE station_id IN (SELECT station_id FROM watch_list)
      AND station_id IN (SELECT station_id FROM stg_stations)
      AND EXISTS (SELECT 1 FROM stg_inventory i WHERE i.station_id = v.station_id
                  AND i.element = v.element AND year(observation_date) BETWEEN first_year AND last_year)
)
