-- The raw airport codes, unchanged.
SELECT * FROM airport_codes
