-- Port cities of silver without a demographic row (lower-cased city and state code).
WITH silver AS ({silver_arrivals}),
counts AS (SELECT application_city, application_state, CAST(count(*) AS BIGINT) AS arrivals FROM silver GROUP BY ALL)
SELECT * FROM counts c
WHERE NOT EXISTS (
    SELECT 1 FROM city_demographics d
    WHERE lower(d.city) = lower(c.application_city) AND lower(d.state_code) = lower(c.application_state)
)
