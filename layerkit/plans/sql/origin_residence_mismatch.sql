-- Travellers whose residence label differs from their citizenship label.
WITH silver AS ({silver_arrivals})
SELECT i94cit_value AS origin_country, i94res_value AS resident_country, CAST(count(*) AS BIGINT) AS arrivals
FROM silver
WHERE i94cit_value <> i94res_value
GROUP BY ALL
