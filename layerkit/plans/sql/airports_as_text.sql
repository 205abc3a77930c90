-- The raw airport codes with every column as text.
SELECT ident, type, name, CAST(elevation_ft AS VARCHAR) AS elevation_ft, continent, iso_country, iso_region,
       municipality, gps_code, iata_code, local_code, coordinates
FROM airport_codes
