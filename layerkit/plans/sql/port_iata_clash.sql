-- Port codes that equal an airport's IATA code.
WITH lookups AS ({lookup_entries})
SELECT p.code AS port_code, p.value AS port_label, a.ident, a.name AS airport_name, a.iso_country, a.municipality
FROM lookups p JOIN airport_codes a ON a.iata_code = p.code
WHERE p.lookup = 'i94port'
