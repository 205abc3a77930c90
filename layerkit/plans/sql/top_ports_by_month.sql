-- The ten busiest port labels of each arrival month, ties broken by label.
WITH silver AS ({silver_arrivals}),
counts AS (
    SELECT CAST(date_trunc('month', arrdate) AS DATE) AS arrival_month, i94port_value,
           CAST(count(*) AS BIGINT) AS arrivals
    FROM silver GROUP BY ALL
),
ranked AS (
    SELECT arrival_month,
           CAST(row_number() OVER (PARTITION BY arrival_month ORDER BY arrivals DESC, i94port_value) AS INTEGER) AS rank,
           i94port_value, arrivals
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
