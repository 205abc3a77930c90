-- Share of decoded arrivals with matflag 'M', per port label and month.
WITH silver AS ({silver_arrivals})
SELECT i94port_value, CAST(date_trunc('month', arrdate) AS DATE) AS arrival_month,
       CAST(count(*) AS BIGINT) AS arrivals,
       CAST(count(*) FILTER (WHERE matflag = 'M') AS BIGINT) AS matched,
       count(*) FILTER (WHERE matflag = 'M') / count(*) AS match_rate
FROM silver
GROUP BY ALL
