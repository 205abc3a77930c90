-- Arrivals failing validation, with the first failing column in decoding order.
WITH lookups AS ({lookup_entries}),
num AS (SELECT DISTINCT lookup, TRY_CAST(code AS DOUBLE) AS code FROM lookups),
txt AS (SELECT DISTINCT lookup, code FROM lookups),
checked AS (
    SELECT a.cicid,
        CASE
            WHEN a.i94cit IS NULL THEN 'null_i94cit'
            WHEN NOT EXISTS (SELECT 1 FROM num WHERE lookup = 'i94cit_res' AND code = a.i94cit) THEN 'unknown_i94cit'
            WHEN a.i94res IS NULL THEN 'null_i94res'
            WHEN NOT EXISTS (SELECT 1 FROM num WHERE lookup = 'i94cit_res' AND code = a.i94res) THEN 'unknown_i94res'
            WHEN a.i94port IS NULL THEN 'null_i94port'
            WHEN NOT EXISTS (SELECT 1 FROM txt WHERE lookup = 'i94port' AND code = a.i94port) THEN 'unknown_i94port'
            WHEN a.i94mode IS NULL THEN 'null_i94mode'
            WHEN NOT EXISTS (SELECT 1 FROM num WHERE lookup = 'i94mode' AND code = a.i94mode) THEN 'unknown_i94mode'
            WHEN a.i94addr IS NULL THEN 'null_i94addr'
            WHEN NOT EXISTS (SELECT 1 FROM txt WHERE lookup = 'i94addr' AND code = a.i94addr) THEN 'unknown_i94addr'
            WHEN a.i94visa IS NULL THEN 'null_i94visa'
            WHEN NOT EXISTS (SELECT 1 FROM num WHERE lookup = 'i94visa' AND code = a.i94visa) THEN 'unknown_i94visa'
        END AS reason
    FROM arrivals a
)
SELECT cicid, reason FROM checked WHERE reason IS NOT NULL
