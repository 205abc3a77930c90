-- Gold counts per state and month, each group once, with distinct cities.
WITH gold AS ({gold_arrivals}),
groups AS (SELECT DISTINCT * EXCLUDE (total_city_population) FROM gold)
SELECT application_state, CAST(date_trunc('month', arrival_date) AS DATE) AS arrival_month,
       CAST(sum(count) AS BIGINT) AS arrivals, CAST(count(DISTINCT application_city) AS BIGINT) AS cities
FROM groups
GROUP BY ALL
