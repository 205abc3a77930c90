-- Records whose arrival month differs from the month of the file they came in.
WITH dated AS (
    SELECT CAST(i94yr AS INTEGER) AS file_year, CAST(i94mon AS INTEGER) AS file_month,
           DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival
    FROM arrivals
)
SELECT file_year, file_month, CAST(date_trunc('month', arrival) AS DATE) AS arrival_month,
       CAST(count(*) AS BIGINT) AS rows
FROM dated
WHERE year(arrival) <> file_year OR month(arrival) <> file_month
GROUP BY ALL
