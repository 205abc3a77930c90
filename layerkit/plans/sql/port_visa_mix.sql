-- Share of each visa class among a port label's decoded arrivals, per month.
WITH silver AS ({silver_arrivals}),
counts AS (
    SELECT i94port_value, CAST(date_trunc('month', arrdate) AS DATE) AS arrival_month, i94visa_value,
           CAST(count(*) AS BIGINT) AS arrivals
    FROM silver GROUP BY ALL
)
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY i94port_value, arrival_month) AS share FROM counts
