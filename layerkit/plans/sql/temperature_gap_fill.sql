-- Missing readings since 1900 filled with the station's mean for the calendar month.
WITH normals AS (
    SELECT City, Country, Latitude, Longitude, month(dt) AS m, avg(AverageTemperature) AS filled_temperature
    FROM city_temperatures WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
    GROUP BY ALL
)
SELECT t.dt, t.City, t.Country, t.Latitude, t.Longitude, n.filled_temperature
FROM city_temperatures t
LEFT JOIN normals n ON n.City = t.City AND n.Country = t.Country AND n.Latitude = t.Latitude
                   AND n.Longitude = t.Longitude AND n.m = month(t.dt)
WHERE t.dt >= TIMESTAMPTZ '1900-01-01 00:00:00+00' AND (t.AverageTemperature IS NULL OR isnan(t.AverageTemperature))
