-- Decoded arrivals per port code, port label and month of arrival.
WITH silver AS ({silver_arrivals})
SELECT i94port, i94port_value, CAST(date_trunc('month', arrdate) AS DATE) AS arrival_month,
       CAST(count(*) AS BIGINT) AS arrivals
FROM silver
GROUP BY ALL
