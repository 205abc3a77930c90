-- The raw city demographics, unchanged.
SELECT * FROM city_demographics
