-- Arrivals with neither NULL nor NaN in the default required columns.
SELECT * FROM arrivals
WHERE i94cit IS NOT NULL AND NOT isnan(i94cit) AND i94res IS NOT NULL AND NOT isnan(i94res)
  AND i94mode IS NOT NULL AND NOT isnan(i94mode) AND i94addr IS NOT NULL
  AND depdate IS NOT NULL AND NOT isnan(depdate) AND i94bir IS NOT NULL AND NOT isnan(i94bir)
