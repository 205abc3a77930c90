-- Arrivals per ten-year age band and gender.
SELECT CASE WHEN isnan(i94bir) THEN NULL ELSE CAST(floor(i94bir / 10) * 10 AS INTEGER) END AS age_band,
       gender, CAST(count(*) AS BIGINT) AS arrivals
FROM arrivals
GROUP BY ALL
