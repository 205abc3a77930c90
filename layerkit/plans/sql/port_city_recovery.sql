-- Port labels without a demographic city in gold, matched to one by their words.
WITH silver AS ({silver_arrivals}),
lost AS (
    SELECT i94port_value, CAST(count(*) AS BIGINT) AS arrivals FROM silver c
    WHERE NOT EXISTS (
        SELECT 1 FROM city_demographics d
        WHERE lower(d.city) = lower(c.application_city) AND lower(d.state_code) = lower(c.application_state)
    )
    GROUP BY ALL
),
cities AS (
    SELECT DISTINCT regexp_extract_all(lower(city), '[\p{L}\p{M}\p{N}]+') AS words, lower(trim(state_code)) AS state FROM city_demographics
),
pairs AS (
    SELECT l.*, c.words, c.state, regexp_extract_all(lower(i94port_value), '[\p{L}\p{M}\p{N}]+') AS label,
           label[len(c.words) + 1:] AS others,
           (SELECT count(DISTINCT o.state) FROM cities o WHERE o.words = c.words) AS n_states
    FROM lost l JOIN cities c ON len(c.words) > 0
),
fits AS (
    SELECT * FROM pairs
    WHERE label[:len(words)] = words
      AND (list_contains(others, state)
           OR (NOT contains(i94port_value, ',') AND n_states = 1 AND NOT list_has_any(others, (SELECT list(DISTINCT state) FROM cities))))
),
best AS (SELECT *, rank() OVER (PARTITION BY i94port_value ORDER BY len(words) DESC) AS place FROM fits)
SELECT i94port_value, min(array_to_string(words, ' ')) AS city_key, min(state) AS state_key, min(arrivals) AS arrivals
FROM best WHERE place = 1
GROUP BY i94port_value HAVING count(*) = 1
