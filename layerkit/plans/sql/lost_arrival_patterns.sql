-- Every combination of code values that at least one percent of the arrivals lost by decoding hold.
WITH lookups AS ({lookup_entries}),
num AS (SELECT DISTINCT lookup, TRY_CAST(code AS DOUBLE) AS code FROM lookups),
flags AS (
    SELECT i94cit, i94res, i94port, i94mode, i94addr, i94visa,
        NOT (EXISTS (SELECT 1 FROM num WHERE lookup = 'i94cit_res' AND code = i94cit)
         AND EXISTS (SELECT 1 FROM num WHERE lookup = 'i94cit_res' AND code = i94res)
         AND EXISTS (SELECT 1 FROM lookups l WHERE lookup = 'i94port' AND l.code = i94port)
         AND EXISTS (SELECT 1 FROM num WHERE lookup = 'i94mode' AND code = i94mode)
         AND EXISTS (SELECT 1 FROM lookups l WHERE lookup = 'i94addr' AND l.code = i94addr)
         AND EXISTS (SELECT 1 FROM num WHERE lookup = 'i94visa' AND code = i94visa)) AS is_lost
    FROM arrivals
),
cubed AS (
    SELECT concat_ws(',', CASE WHEN grouping(i94cit) = 0 THEN 'i94cit' END, CASE WHEN grouping(i94res) = 0 THEN 'i94res' END,
                     CASE WHEN grouping(i94port) = 0 THEN 'i94port' END, CASE WHEN grouping(i94mode) = 0 THEN 'i94mode' END,
                     CASE WHEN grouping(i94addr) = 0 THEN 'i94addr' END, CASE WHEN grouping(i94visa) = 0 THEN 'i94visa' END) AS fixed_columns,
           i94cit, i94res, i94port, i94mode, i94addr, i94visa,
           CAST(count(*) FILTER (WHERE is_lost) AS BIGINT) AS lost, CAST(count(*) AS BIGINT) AS arrivals
    FROM flags GROUP BY CUBE (i94cit, i94res, i94port, i94mode, i94addr, i94visa)
)
SELECT *, lost / arrivals AS loss_rate FROM cubed
WHERE fixed_columns <> '' AND lost > 0 AND lost * 100 >= (SELECT count(*) FROM flags WHERE is_lost)
