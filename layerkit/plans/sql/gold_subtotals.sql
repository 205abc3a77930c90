-- Gold counts by state, citizenship and month with all subtotals; each group once, each city once a row.
WITH gold AS ({gold_arrivals}),
groups AS (
    SELECT DISTINCT * EXCLUDE (total_city_population), CAST(date_trunc('month', arrival_date) AS DATE) AS arrival_month FROM gold
)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(application_state) = 0 THEN 'application_state' END,
                                 CASE WHEN grouping(origin_country) = 0 THEN 'origin_country' END,
                                 CASE WHEN grouping(arrival_month) = 0 THEN 'arrival_month' END), ''), 'total') AS level,
       application_state, origin_country, arrival_month, CAST(sum(count) AS BIGINT) AS arrivals,
       CAST(count(DISTINCT application_city || '|' || state) AS BIGINT) AS cities
FROM (SELECT *, application_state AS state FROM groups)
GROUP BY CUBE (application_state, origin_country, arrival_month)
