-- Silver temperatures: United States readings strictly after 2010-01-01 00:00 UTC with a non-NULL value.
SELECT dt, AverageTemperature AS averagetemperature, AverageTemperatureUncertainty AS averagetemperatureuncertainty,
       City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude
FROM city_temperatures
WHERE dt > TIMESTAMPTZ '2010-01-01 00:00:00+00' AND Country = 'United States' AND AverageTemperature IS NOT NULL
