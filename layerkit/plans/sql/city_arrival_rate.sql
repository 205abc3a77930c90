-- Yearly arrivals of each gold city against its population.
WITH gold AS ({gold_arrivals})
SELECT application_city, application_state, total_city_population, CAST(sum(count) AS BIGINT) AS arrivals,
       CASE WHEN total_city_population IS NULL OR total_city_population = 0 THEN NULL
            ELSE sum(count) * 100000.0 / total_city_population END AS arrivals_per_100k
FROM gold
GROUP BY application_city, application_state, total_city_population
