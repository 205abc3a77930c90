-- The five code lookups parsed from label_files: one row per block line holding '='.
-- A block runs from the first occurrence of its marker to the next ';'.
WITH markers(marker, lookup) AS (
    VALUES ('I94CIT', 'i94cit_res'), ('I94PORT', 'i94port'), ('I94MODE', 'i94mode'),
           ('I94ADDR', 'i94addr'), ('I94VISA', 'i94visa')
),
blocks AS (
    SELECT m.lookup, split_part(substr(f.content, instr(f.content, m.marker)), ';', 1) AS block
    FROM label_files f, markers m
),
lines AS (
    SELECT lookup, unnest(regexp_split_to_array(block, '\r\n|\r|\n')) AS line FROM blocks
)
SELECT lookup,
       trim(split_part(line, '=', 1), ' ''' || chr(9)) AS code,
       trim(split_part(line, '=', 2), ' ''' || chr(9)) AS value
FROM lines
WHERE contains(line, '=')
