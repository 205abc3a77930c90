-- Contract report of the gold table: the seven group columns and count filled, the seven unique.
WITH gold AS ({gold_arrivals}),
reports AS (
SELECT 'grouped_immigration_data' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE origin_country IS NULL OR resident_country IS NULL OR application_state IS NULL OR application_city IS NULL OR arrival_date IS NULL OR i94mode_value IS NULL OR i94visa_value IS NULL OR count IS NULL) AS BIGINT) AS incomplete_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM gold GROUP BY origin_country, resident_country, application_state, application_city, arrival_date, i94mode_value, i94visa_value HAVING count(*) > 1)) AS duplicate_keys
FROM gold
)
SELECT *, row_count > 0 AND incomplete_rows = 0 AND duplicate_keys = 0 AS passed FROM reports
