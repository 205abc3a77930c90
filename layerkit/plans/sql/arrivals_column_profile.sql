-- NULL, NaN and exact distinct counts of every arrivals column.
SELECT 'cicid' AS column_name, CAST(count(*) FILTER (WHERE "cicid" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan("cicid")) AS BIGINT) AS nan_count, CAST(count(DISTINCT "cicid") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'i94yr' AS column_name, CAST(count(*) FILTER (WHERE "i94yr" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94yr")) AS BIGINT) AS nan_count, CAST(count(DISTINCT "i94yr") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'i94mon' AS column_name, CAST(count(*) FILTER (WHERE "i94mon" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94mon")) AS BIGINT) AS nan_count, CAST(count(DISTINCT "i94mon") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'i94cit' AS column_name, CAST(count(*) FILTER (WHERE "i94cit" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94cit")) AS BIGINT) AS nan_count, CAST(count(DISTINCT "i94cit") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'i94res' AS column_name, CAST(count(*) FILTER (WHERE "i94res" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94res")) AS BIGINT) AS nan_count, CAST(count(DISTINCT "i94res") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'i94port' AS column_name, CAST(count(*) FILTER (WHERE "i94port" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "i94port") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'arrdate' AS column_name, CAST(count(*) FILTER (WHERE "arrdate" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan("arrdate")) AS BIGINT) AS nan_count, CAST(count(DISTINCT "arrdate") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'i94mode' AS column_name, CAST(count(*) FILTER (WHERE "i94mode" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94mode")) AS BIGINT) AS nan_count, CAST(count(DISTINCT "i94mode") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'i94addr' AS column_name, CAST(count(*) FILTER (WHERE "i94addr" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "i94addr") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'depdate' AS column_name, CAST(count(*) FILTER (WHERE "depdate" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan("depdate")) AS BIGINT) AS nan_count, CAST(count(DISTINCT "depdate") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'i94bir' AS column_name, CAST(count(*) FILTER (WHERE "i94bir" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94bir")) AS BIGINT) AS nan_count, CAST(count(DISTINCT "i94bir") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'i94visa' AS column_name, CAST(count(*) FILTER (WHERE "i94visa" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94visa")) AS BIGINT) AS nan_count, CAST(count(DISTINCT "i94visa") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'count' AS column_name, CAST(count(*) FILTER (WHERE "count" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan("count")) AS BIGINT) AS nan_count, CAST(count(DISTINCT "count") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'dtadfile' AS column_name, CAST(count(*) FILTER (WHERE "dtadfile" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "dtadfile") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'visapost' AS column_name, CAST(count(*) FILTER (WHERE "visapost" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "visapost") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'occup' AS column_name, CAST(count(*) FILTER (WHERE "occup" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "occup") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'entdepa' AS column_name, CAST(count(*) FILTER (WHERE "entdepa" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "entdepa") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'entdepd' AS column_name, CAST(count(*) FILTER (WHERE "entdepd" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "entdepd") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'entdepu' AS column_name, CAST(count(*) FILTER (WHERE "entdepu" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "entdepu") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'matflag' AS column_name, CAST(count(*) FILTER (WHERE "matflag" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "matflag") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'biryear' AS column_name, CAST(count(*) FILTER (WHERE "biryear" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan("biryear")) AS BIGINT) AS nan_count, CAST(count(DISTINCT "biryear") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'dtaddto' AS column_name, CAST(count(*) FILTER (WHERE "dtaddto" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "dtaddto") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'gender' AS column_name, CAST(count(*) FILTER (WHERE "gender" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "gender") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'insnum' AS column_name, CAST(count(*) FILTER (WHERE "insnum" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "insnum") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'airline' AS column_name, CAST(count(*) FILTER (WHERE "airline" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "airline") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'admnum' AS column_name, CAST(count(*) FILTER (WHERE "admnum" IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE isnan("admnum")) AS BIGINT) AS nan_count, CAST(count(DISTINCT "admnum") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'fltno' AS column_name, CAST(count(*) FILTER (WHERE "fltno" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "fltno") AS BIGINT) AS distinct_count FROM arrivals
UNION ALL
SELECT 'visatype' AS column_name, CAST(count(*) FILTER (WHERE "visatype" IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS nan_count, CAST(count(DISTINCT "visatype") AS BIGINT) AS distinct_count FROM arrivals
