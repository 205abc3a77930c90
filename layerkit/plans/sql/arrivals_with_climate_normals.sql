-- Gold rows with the city's mean silver temperature for the month of arrival.
WITH gold AS ({gold_arrivals}),
temps AS ({silver_temperatures}),
normals AS (
    SELECT lower(city) AS city_key, month(dt) AS m, avg(averagetemperature) AS city_normal_temperature,
           CAST(count(*) AS BIGINT) AS readings
    FROM temps WHERE NOT isnan(averagetemperature) GROUP BY ALL
)
SELECT g.*, n.city_normal_temperature, coalesce(n.readings, 0) AS readings
FROM gold g LEFT JOIN normals n ON n.city_key = lower(g.application_city) AND n.m = month(g.arrival_date)
