-- The raw arrivals, unchanged.
SELECT * FROM arrivals
