-- Gold: silver rows counted per seven keys, joined to the distinct
-- (lower city, lower state code, population) of the demographics.
WITH silver AS (
    {silver_arrivals}
),
grouped AS (
    SELECT i94cit_value AS origin_country, i94res_value AS resident_country,
           application_state, application_city, arrdate AS arrival_date,
           i94mode_value, i94visa_value, CAST(count(*) AS BIGINT) AS count
    FROM silver
    GROUP BY ALL
),
cities AS (
    SELECT DISTINCT lower(city) AS city_key, lower(state_code) AS state_key, total_population
    FROM city_demographics
)
SELECT g.*, c.total_population AS total_city_population
FROM grouped g
JOIN cities c ON lower(g.application_state) = c.state_key AND lower(g.application_city) = c.city_key
