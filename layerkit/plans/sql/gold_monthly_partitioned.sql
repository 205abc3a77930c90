-- Gold rows with their month of arrival.
WITH gold AS ({gold_arrivals})
SELECT *, CAST(date_trunc('month', arrival_date) AS DATE) AS arrival_month FROM gold
