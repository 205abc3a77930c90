-- Arrivals per arrival day (1960-01-01 plus the truncated day number) and port code.
SELECT DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date, i94port,
       CAST(count(*) AS BIGINT) AS arrivals
FROM arrivals
GROUP BY ALL
