-- Every raw column name with its normalised form.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS source_name,
       regexp_replace(lower(column_name), '[ -]', '_', 'g') AS normalized_name
FROM information_schema.columns
WHERE table_name IN ('arrivals', 'label_files', 'city_demographics', 'city_temperatures', 'airport_codes')
