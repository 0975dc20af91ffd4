-- Ten most frequent colour codes over all unit rows.
SELECT VEH_COLOR_ID, CAST(count(*) AS BIGINT) AS count
FROM units
GROUP BY VEH_COLOR_ID
ORDER BY count DESC, VEH_COLOR_ID ASC NULLS LAST
LIMIT 10
