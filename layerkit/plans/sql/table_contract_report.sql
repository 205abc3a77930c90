-- Arrivals against the contract: cicid, i94yr and arrdate filled; cicid unique.
WITH report AS (
    SELECT 'arrivals' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
           CAST(count(*) FILTER (WHERE cicid IS NULL OR isnan(cicid) OR i94yr IS NULL OR isnan(i94yr)
                                    OR arrdate IS NULL OR isnan(arrdate)) AS BIGINT) AS incomplete_rows,
           (SELECT CAST(count(*) AS BIGINT) FROM (SELECT cicid FROM arrivals GROUP BY cicid HAVING count(*) > 1)) AS duplicate_keys
    FROM arrivals
)
SELECT *, row_count > 0 AND incomplete_rows = 0 AND duplicate_keys = 0 AS passed FROM report
