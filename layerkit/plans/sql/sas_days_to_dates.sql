-- Day numbers since 1960-01-01 with their dates, fractions truncated toward zero.
SELECT cicid, arrdate, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
       depdate, DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS departure_date
FROM arrivals
