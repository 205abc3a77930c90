-- Median stay and share of overstays per country of citizenship.
WITH silver AS ({silver_arrivals}),
stays AS (
    SELECT i94cit_value, depdate, depdate - arrdate AS stay,
           CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until
    FROM silver
)
SELECT i94cit_value,
       CAST(count(*) FILTER (WHERE stay >= 0) AS BIGINT) AS stays,
       CAST(median(stay) FILTER (WHERE stay >= 0) AS DOUBLE) AS median_stay,
       avg(CAST(depdate > until AS INTEGER)) FILTER (WHERE stay >= 0 AND until IS NOT NULL) AS overstay_share
FROM stays
GROUP BY ALL
