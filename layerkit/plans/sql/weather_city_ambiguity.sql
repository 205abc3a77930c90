-- City names shared by several stations.
WITH stations AS (SELECT DISTINCT City, Country, Latitude, Longitude FROM city_temperatures)
SELECT lower(City) AS city_key, CAST(count(*) AS BIGINT) AS stations, CAST(count(DISTINCT Country) AS BIGINT) AS countries
FROM stations GROUP BY ALL HAVING count(*) >= 2
