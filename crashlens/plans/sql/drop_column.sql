-- Per body style, the ethnicity with most person-unit pairs of the same crash.
WITH pairs AS (
    SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n
    FROM persons p
    JOIN units u ON p.CRASH_ID = u.CRASH_ID
    GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, CAST(n AS BIGINT) AS count
FROM (
    SELECT *, rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC) AS rk
    FROM pairs
) r
WHERE rk = 1
