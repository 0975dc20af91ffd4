-- Person-unit pairs of the same crash per (ethnicity, body style).
SELECT p.PRSN_ETHNICITY_ID, u.VEH_BODY_STYL_ID, CAST(count(*) AS BIGINT) AS count
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID
GROUP BY p.PRSN_ETHNICITY_ID, u.VEH_BODY_STYL_ID
