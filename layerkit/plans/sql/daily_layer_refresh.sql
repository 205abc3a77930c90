-- Gate reports of the layers a refresh runs: silver only after bronze passed, gold only after silver passed.
WITH bronze AS ({bronze_quality_gate}),
silver_gate AS ({silver_quality_gate}),
gold_gate AS ({gold_quality_gate})
SELECT 'bronze' AS layer, * FROM bronze
UNION ALL SELECT 'silver', * FROM silver_gate WHERE (SELECT bool_and(passed) FROM bronze)
UNION ALL SELECT 'gold', * FROM gold_gate
  WHERE (SELECT bool_and(passed) FROM bronze) AND (SELECT bool_and(passed) FROM silver_gate)
