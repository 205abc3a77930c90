-- Span and completeness of each United States station.
SELECT City, Latitude, Longitude, min(dt) AS first_reading, max(dt) AS last_reading,
       CAST(count(*) FILTER (WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE AverageTemperature IS NULL OR isnan(AverageTemperature)) AS BIGINT) AS missing
FROM city_temperatures WHERE Country = 'United States'
GROUP BY ALL
