-- Contract reports of the nine bronze tables: rows, rows missing a required value,
-- key values held by several rows, and the verdict.
WITH lookups AS ({lookup_entries}),
bronze_temps AS ({bronze_temperatures}),
lk_i94cit_res AS (SELECT code, value FROM lookups WHERE lookup = 'i94cit_res'),
lk_i94port AS (SELECT code, value FROM lookups WHERE lookup = 'i94port'),
lk_i94mode AS (SELECT code, value FROM lookups WHERE lookup = 'i94mode'),
lk_i94addr AS (SELECT code, value FROM lookups WHERE lookup = 'i94addr'),
lk_i94visa AS (SELECT code, value FROM lookups WHERE lookup = 'i94visa'),
reports AS (
SELECT 'airport_codes' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE ident IS NULL OR coordinates IS NULL OR type IS NULL OR name IS NULL) AS BIGINT) AS incomplete_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM airport_codes GROUP BY ident, coordinates HAVING count(*) > 1)) AS duplicate_keys
FROM airport_codes
UNION ALL
SELECT 'us_city_demographic' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE city IS NULL OR state IS NULL OR race IS NULL OR total_population IS NULL) AS BIGINT) AS incomplete_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM city_demographics GROUP BY city, state, race HAVING count(*) > 1)) AS duplicate_keys
FROM city_demographics
UNION ALL
SELECT 'world_temperature' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE dt IS NULL OR city IS NULL OR country IS NULL OR latitude IS NULL OR longitude IS NULL) AS BIGINT) AS incomplete_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM bronze_temps GROUP BY dt, city, country, latitude, longitude HAVING count(*) > 1)) AS duplicate_keys
FROM bronze_temps
UNION ALL
SELECT 'i94cit_res' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE code IS NULL OR value IS NULL) AS BIGINT) AS incomplete_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM lk_i94cit_res GROUP BY code, value HAVING count(*) > 1)) AS duplicate_keys
FROM lk_i94cit_res
UNION ALL
SELECT 'i94port' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE code IS NULL OR value IS NULL) AS BIGINT) AS incomplete_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM lk_i94port GROUP BY code, value HAVING count(*) > 1)) AS duplicate_keys
FROM lk_i94port
UNION ALL
SELECT 'i94mode' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE code IS NULL OR value IS NULL) AS BIGINT) AS incomplete_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM lk_i94mode GROUP BY code, value HAVING count(*) > 1)) AS duplicate_keys
FROM lk_i94mode
UNION ALL
SELECT 'i94addr' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE code IS NULL OR value IS NULL) AS BIGINT) AS incomplete_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM lk_i94addr GROUP BY code, value HAVING count(*) > 1)) AS duplicate_keys
FROM lk_i94addr
UNION ALL
SELECT 'i94visa' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE code IS NULL OR value IS NULL) AS BIGINT) AS incomplete_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM lk_i94visa GROUP BY code, value HAVING count(*) > 1)) AS duplicate_keys
FROM lk_i94visa
UNION ALL
SELECT 'i94_immigration' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE cicid IS NULL OR isnan(cicid) OR i94yr IS NULL OR isnan(i94yr) OR arrdate IS NULL OR isnan(arrdate)) AS BIGINT) AS incomplete_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM arrivals GROUP BY cicid HAVING count(*) > 1)) AS duplicate_keys
FROM arrivals
)
SELECT *, row_count > 0 AND incomplete_rows = 0 AND duplicate_keys = 0 AS passed FROM reports
