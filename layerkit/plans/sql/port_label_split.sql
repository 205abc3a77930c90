-- Port labels split at their first and last ', '.
WITH lookups AS ({lookup_entries})
SELECT code, value, split_part(value, ', ', 1) AS application_city, split_part(value, ', ', -1) AS application_state
FROM lookups WHERE lookup = 'i94port'
