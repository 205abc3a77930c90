-- Gold groups with the temperature read at 00:00 UTC on the arrival day in a same-named city.
WITH gold AS ({gold_arrivals}),
temps AS ({silver_temperatures})
SELECT DISTINCT g.origin_country, g.resident_country, g.application_state, g.application_city, g.arrival_date,
       g.i94mode_value, g.i94visa_value, g.count, t.averagetemperature AS city_average_temperature
FROM gold g JOIN temps t
  ON lower(t.city) = lower(g.application_city) AND t.dt = CAST(g.arrival_date AS TIMESTAMP) AT TIME ZONE 'UTC'
