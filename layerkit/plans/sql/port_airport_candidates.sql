-- US airports in a port's city and state.
WITH lookups AS ({lookup_entries}),
ports AS (
    SELECT code, split_part(value, ', ', 1) AS application_city, split_part(value, ', ', -1) AS application_state
    FROM lookups WHERE lookup = 'i94port'
)
SELECT p.code AS port_code, p.application_city, p.application_state, a.ident, a.type, a.iata_code
FROM ports p JOIN airport_codes a
  ON a.iso_country = 'US' AND lower(a.municipality) = lower(p.application_city)
 AND a.iso_region = 'US-' || p.application_state
