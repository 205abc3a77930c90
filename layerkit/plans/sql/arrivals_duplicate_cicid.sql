-- Record ids held by two or more rows, with the number of distinct rows among them.
WITH versions AS (SELECT a.*, count(*) AS copies FROM arrivals a GROUP BY ALL)
SELECT cicid, CAST(sum(copies) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS versions
FROM versions
GROUP BY cicid
HAVING sum(copies) > 1
