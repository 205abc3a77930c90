-- Length of stay per visa class.
WITH silver AS ({silver_arrivals}),
stays AS (SELECT i94visa_value, depdate, depdate - arrdate AS stay FROM silver)
SELECT i94visa_value,
       CAST(count(*) FILTER (WHERE stay >= 0) AS BIGINT) AS stays,
       avg(stay) FILTER (WHERE stay >= 0) AS avg_stay,
       CAST(min(stay) FILTER (WHERE stay >= 0) AS INTEGER) AS min_stay,
       CAST(max(stay) FILTER (WHERE stay >= 0) AS INTEGER) AS max_stay,
       CAST(count(*) FILTER (WHERE stay < 0) AS BIGINT) AS negative_stays,
       CAST(count(*) FILTER (WHERE depdate IS NULL) AS BIGINT) AS missing_departures
FROM stays
GROUP BY ALL
