-- Port days with at least 20 arrivals and more than three times the mean of the 28 preceding
-- days (empty days count as zero), once the window starts on or after the port's first day.
WITH counts AS (
    SELECT i94port, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
           CAST(count(*) AS BIGINT) AS arrivals
    FROM arrivals WHERE i94port IS NOT NULL GROUP BY ALL
),
scored AS (
    SELECT *, min(arrival_date) OVER (PARTITION BY i94port) AS first_day,
           coalesce(sum(arrivals) OVER (PARTITION BY i94port ORDER BY arrival_date
                    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING), 0) AS window_sum
    FROM counts
)
SELECT i94port, arrival_date, arrivals, window_sum / 28.0 AS trailing_mean
FROM scored
WHERE arrival_date - 28 >= first_day AND arrivals >= 20 AND arrivals > 3 * window_sum / 28.0
