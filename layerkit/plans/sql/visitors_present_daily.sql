-- Visitors present in each state on every day of 2016, by comparing each stay with each day.
WITH arrivals AS (SELECT * FROM year_end_arrivals),
silver AS ({silver_arrivals}),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)),
states AS (SELECT DISTINCT i94addr_value FROM silver)
SELECT s.i94addr_value, d.day,
       CAST(count(*) FILTER (WHERE v.arrdate <= d.day AND v.depdate >= d.day) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE v.arrdate <= d.day AND v.depdate IS NULL) AS BIGINT) AS undeparted
FROM states s CROSS JOIN days d JOIN silver v ON v.i94addr_value = s.i94addr_value
GROUP BY ALL
