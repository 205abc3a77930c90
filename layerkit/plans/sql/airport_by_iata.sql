-- Airports carrying the IATA code 'LOS'.
SELECT * FROM airport_codes WHERE iata_code = 'LOS'
