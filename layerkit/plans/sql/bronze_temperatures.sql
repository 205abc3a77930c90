-- The raw city temperatures with normalised column names.
SELECT dt, AverageTemperature AS averagetemperature, AverageTemperatureUncertainty AS averagetemperatureuncertainty,
       City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude
FROM city_temperatures
