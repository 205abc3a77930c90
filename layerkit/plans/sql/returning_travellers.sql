-- Distinct travellers of each month and those of them who arrive again in each later month.
WITH seen AS (
    SELECT DISTINCT admnum, CAST(date_trunc('month', DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS DATE) AS month
    FROM arrivals WHERE admnum IS NOT NULL AND NOT isnan(admnum)
),
months AS (SELECT month, count(*) AS travellers FROM seen GROUP BY month),
pairs AS (SELECT a.month AS m, b.month AS l, count(*) AS n FROM seen a JOIN seen b ON a.admnum = b.admnum AND a.month < b.month GROUP BY ALL)
SELECT a.month AS arrival_month, b.month AS later_month, CAST(a.travellers AS BIGINT) AS travellers, CAST(coalesce(n, 0) AS BIGINT) AS returned
FROM months a JOIN months b ON a.month < b.month LEFT JOIN pairs ON m = a.month AND l = b.month
