-- Unknown non-NULL code values per decoded column, with their row counts.
WITH lookups AS ({lookup_entries}),
num AS (SELECT DISTINCT lookup, TRY_CAST(code AS DOUBLE) AS code FROM lookups),
txt AS (SELECT DISTINCT lookup, code FROM lookups),
unknown AS (
    SELECT 'i94cit' AS code_column, CAST(i94cit AS VARCHAR) AS code FROM arrivals a
        WHERE i94cit IS NOT NULL AND NOT EXISTS (SELECT 1 FROM num WHERE lookup = 'i94cit_res' AND code = a.i94cit)
    UNION ALL SELECT 'i94res', CAST(i94res AS VARCHAR) FROM arrivals a
        WHERE i94res IS NOT NULL AND NOT EXISTS (SELECT 1 FROM num WHERE lookup = 'i94cit_res' AND code = a.i94res)
    UNION ALL SELECT 'i94port', i94port FROM arrivals a
        WHERE i94port IS NOT NULL AND NOT EXISTS (SELECT 1 FROM txt WHERE lookup = 'i94port' AND code = a.i94port)
    UNION ALL SELECT 'i94mode', CAST(i94mode AS VARCHAR) FROM arrivals a
        WHERE i94mode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM num WHERE lookup = 'i94mode' AND code = a.i94mode)
    UNION ALL SELECT 'i94addr', i94addr FROM arrivals a
        WHERE i94addr IS NOT NULL AND NOT EXISTS (SELECT 1 FROM txt WHERE lookup = 'i94addr' AND code = a.i94addr)
    UNION ALL SELECT 'i94visa', CAST(i94visa AS VARCHAR) FROM arrivals a
        WHERE i94visa IS NOT NULL AND NOT EXISTS (SELECT 1 FROM num WHERE lookup = 'i94visa' AND code = a.i94visa)
)
SELECT code_column, code, CAST(count(*) AS BIGINT) AS rows FROM unknown GROUP BY ALL
