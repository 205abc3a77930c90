-- Labels carried by several distinct codes of one lookup.
WITH lookups AS ({lookup_entries})
SELECT lookup, value, CAST(count(DISTINCT code) AS BIGINT) AS codes FROM lookups GROUP BY ALL
HAVING count(DISTINCT code) >= 2
