-- Correlation of a port city's monthly arrivals in 2016 with its monthly temperature.
WITH silver AS ({silver_arrivals}),
temps AS (
    SELECT lower("City") AS city, month(dt) AS month, avg("AverageTemperature") AS temperature
    FROM recent_temperatures
    WHERE "Country" = 'United States' AND year(dt) = 2016 AND NOT isnan("AverageTemperature")
    GROUP BY ALL
),
months AS (
    SELECT c.application_city, c.application_state, t.temperature,
           (SELECT count(*) FROM silver s
            WHERE s.application_city = c.application_city AND s.application_state = c.application_state
              AND year(s.arrdate) = 2016 AND month(s.arrdate) = t.month) AS n
    FROM (SELECT DISTINCT application_city, application_state FROM silver) c
    JOIN temps t ON t.city = lower(c.application_city)
)
SELECT application_city, application_state, CAST(count(*) AS INTEGER) AS months, CAST(sum(n) AS BIGINT) AS arrivals,
       CASE WHEN count(*) >= 3 AND min(n) <> max(n) AND min(temperature) <> max(temperature) THEN corr(n, temperature) END AS correlation
FROM months
GROUP BY ALL
