-- Rows and columns of every raw table.
SELECT 'arrivals' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 28 AS column_count FROM arrivals
UNION ALL SELECT 'label_files', count(*), 2 FROM label_files
UNION ALL SELECT 'city_demographics', count(*), 12 FROM city_demographics
UNION ALL SELECT 'city_temperatures', count(*), 7 FROM city_temperatures
UNION ALL SELECT 'airport_codes', count(*), 12 FROM airport_codes
