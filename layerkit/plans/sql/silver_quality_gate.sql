-- Contract reports of the four silver tables.
WITH silver AS ({silver_arrivals}),
silver_temps AS ({silver_temperatures}),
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
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM silver_temps GROUP BY dt, city, country, latitude, longitude HAVING count(*) > 1)) AS duplicate_keys
FROM silver_temps
UNION ALL
SELECT 'i94_immigration' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE cicid IS NULL OR isnan(cicid) OR i94yr IS NULL OR isnan(i94yr) OR arrdate IS NULL OR i94cit_value IS NULL OR i94res_value IS NULL OR i94port_value IS NULL OR i94mode_value IS NULL OR i94visa_value IS NULL) AS BIGINT) AS incomplete_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM silver GROUP BY cicid HAVING count(*) > 1)) AS duplicate_keys
FROM silver
)
SELECT *, row_count > 0 AND incomplete_rows = 0 AND duplicate_keys = 0 AS passed FROM reports
