-- Rows lost by each decoded column: NULL codes and unknown codes, each column on its own.
WITH lookups AS ({lookup_entries}),
num AS (SELECT DISTINCT lookup, TRY_CAST(code AS DOUBLE) AS code FROM lookups),
txt AS (SELECT DISTINCT lookup, code FROM lookups),
flags AS (
    SELECT a.i94cit, a.i94res, a.i94port, a.i94mode, a.i94addr, a.i94visa,
        EXISTS (SELECT 1 FROM num WHERE lookup = 'i94cit_res' AND code = a.i94cit) AS hit_cit,
        EXISTS (SELECT 1 FROM num WHERE lookup = 'i94cit_res' AND code = a.i94res) AS hit_res,
        EXISTS (SELECT 1 FROM txt WHERE lookup = 'i94port' AND code = a.i94port) AS hit_port,
        EXISTS (SELECT 1 FROM num WHERE lookup = 'i94mode' AND code = a.i94mode) AS hit_mode,
        EXISTS (SELECT 1 FROM txt WHERE lookup = 'i94addr' AND code = a.i94addr) AS hit_addr,
        EXISTS (SELECT 1 FROM num WHERE lookup = 'i94visa' AND code = a.i94visa) AS hit_visa
    FROM arrivals a
)
SELECT 'i94cit' AS code_column, CAST(count(*) FILTER (WHERE i94cit IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE i94cit IS NOT NULL AND NOT hit_cit) AS BIGINT) AS unmatched_rows FROM flags
UNION ALL SELECT 'i94res', count(*) FILTER (WHERE i94res IS NULL), count(*) FILTER (WHERE i94res IS NOT NULL AND NOT hit_res) FROM flags
UNION ALL SELECT 'i94port', count(*) FILTER (WHERE i94port IS NULL), count(*) FILTER (WHERE i94port IS NOT NULL AND NOT hit_port) FROM flags
UNION ALL SELECT 'i94mode', count(*) FILTER (WHERE i94mode IS NULL), count(*) FILTER (WHERE i94mode IS NOT NULL AND NOT hit_mode) FROM flags
UNION ALL SELECT 'i94addr', count(*) FILTER (WHERE i94addr IS NULL), count(*) FILTER (WHERE i94addr IS NOT NULL AND NOT hit_addr) FROM flags
UNION ALL SELECT 'i94visa', count(*) FILTER (WHERE i94visa IS NULL), count(*) FILTER (WHERE i94visa IS NOT NULL AND NOT hit_visa) FROM flags
