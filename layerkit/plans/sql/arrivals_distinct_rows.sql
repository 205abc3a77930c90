-- Distinct arrivals rows over all 28 columns.
SELECT DISTINCT * FROM arrivals
