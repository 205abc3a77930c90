-- Departures after the admitted-until day (dtaddto as mmddyyyy), per class of admission.
WITH days AS (
    SELECT visatype,
           CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS until,
           DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS dep
    FROM arrivals
)
SELECT visatype,
       CAST(count(*) FILTER (WHERE until IS NOT NULL) AS BIGINT) AS admitted,
       CAST(count(*) FILTER (WHERE until IS NOT NULL AND dep IS NOT NULL) AS BIGINT) AS departed,
       CAST(count(*) FILTER (WHERE dep > until) AS BIGINT) AS overstays,
       CASE WHEN count(*) FILTER (WHERE until IS NOT NULL AND dep IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE dep > until) / count(*) FILTER (WHERE until IS NOT NULL AND dep IS NOT NULL)
       END AS overstay_rate,
       avg(dep - until) FILTER (WHERE dep > until) AS avg_overstay_days
FROM days
GROUP BY visatype
