-- Per crash table, rows, distinct rows and rows repeating another row.
SELECT table_name, CAST(n AS BIGINT) AS rows, CAST(d AS BIGINT) AS distinct_rows, CAST(n - d AS BIGINT) AS repeated_rows
FROM (
    SELECT 'units' AS table_name, (SELECT count(*) FROM units) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM units)) AS d
    UNION ALL SELECT 'persons', (SELECT count(*) FROM persons), (SELECT count(*) FROM (SELECT DISTINCT * FROM persons))
    UNION ALL SELECT 'charges', (SELECT count(*) FROM charges), (SELECT count(*) FROM (SELECT DISTINCT * FROM charges))
    UNION ALL SELECT 'damages', (SELECT count(*) FROM damages), (SELECT count(*) FROM (SELECT DISTINCT * FROM damages))
    UNION ALL SELECT 'endorsements', (SELECT count(*) FROM endorsements), (SELECT count(*) FROM (SELECT DISTINCT * FROM endorsements))
    UNION ALL SELECT 'restrictions', (SELECT count(*) FROM restrictions), (SELECT count(*) FROM (SELECT DISTINCT * FROM restrictions))
) t
