-- Readings more than three population standard deviations from their station-month mean.
WITH r AS (
    SELECT *, month(dt) AS m FROM city_temperatures
    WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
),
s AS (
    SELECT City, Country, Latitude, Longitude, m, count(*) AS n, avg(AverageTemperature) AS mean,
           stddev_pop(AverageTemperature) AS sd
    FROM r GROUP BY ALL
)
SELECT r.dt, r.City, r.Country, r.Latitude, r.Longitude, r.AverageTemperature,
       (r.AverageTemperature - s.mean) / s.sd AS zscore
FROM r JOIN s USING (City, Country, Latitude, Longitude, m)
WHERE s.n >= 10 AND s.sd > 0 AND abs(r.AverageTemperature - s.mean) > 3 * s.sd
