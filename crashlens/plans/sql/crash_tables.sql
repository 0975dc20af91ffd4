-- The six declared tables as loaded: column and row counts.
SELECT 'units' AS table_name, 37 AS columns, CAST(count(*) AS BIGINT) AS rows FROM units
UNION ALL SELECT 'persons', 32, count(*) FROM persons
UNION ALL SELECT 'charges', 5, count(*) FROM charges
UNION ALL SELECT 'damages', 2, count(*) FROM damages
UNION ALL SELECT 'endorsements', 3, count(*) FROM endorsements
UNION ALL SELECT 'restrictions', 3, count(*) FROM restrictions
