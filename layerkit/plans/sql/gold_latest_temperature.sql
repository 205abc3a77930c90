-- Gold rows with the latest reading, up to the arrival day, of every United States station of the city's name.
WITH gold AS ({gold_arrivals}),
readings AS (
    SELECT City AS station_city, Latitude AS latitude, Longitude AS longitude,
           CAST(dt AT TIME ZONE 'UTC' AS DATE) AS reading_date, AverageTemperature AS city_average_temperature
    FROM recent_temperatures
    WHERE Country = 'United States' AND AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
),
served AS (SELECT DISTINCT station_city, latitude, longitude FROM readings),
wanted AS (SELECT g.*, s.* FROM gold g JOIN served s ON lower(g.application_city) = lower(s.station_city))
SELECT w.*, r.reading_date, r.city_average_temperature
FROM wanted w ASOF JOIN readings r
  ON w.station_city = r.station_city AND w.latitude = r.latitude AND w.longitude = r.longitude AND w.arrival_date >= r.reading_date
