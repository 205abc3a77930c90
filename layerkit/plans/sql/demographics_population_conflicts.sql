-- Cities whose demographic rows carry different total populations.
SELECT lower(city) AS city_key, lower(state_code) AS state_key,
       CAST(count(DISTINCT total_population) AS BIGINT) AS populations,
       min(total_population) AS min_population, max(total_population) AS max_population
FROM city_demographics
GROUP BY ALL
HAVING count(DISTINCT total_population) >= 2
