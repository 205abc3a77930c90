-- Entries of the five marked blocks, by marker.
WITH lookups AS ({lookup_entries})
SELECT CASE lookup WHEN 'i94cit_res' THEN 'I94CIT' WHEN 'i94port' THEN 'I94PORT' WHEN 'i94mode' THEN 'I94MODE'
                   WHEN 'i94addr' THEN 'I94ADDR' ELSE 'I94VISA' END AS marker, code, value
FROM lookups
