-- City, state and group keys held by several demographic rows.
SELECT city, state, race, CAST(count(*) AS BIGINT) AS n FROM city_demographics GROUP BY ALL HAVING count(*) > 1
