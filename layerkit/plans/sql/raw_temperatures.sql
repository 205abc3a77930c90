-- The raw city temperatures, unchanged.
SELECT * FROM city_temperatures
