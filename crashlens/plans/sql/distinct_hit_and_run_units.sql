-- Distinct hit-and-run units whose driver holds a non-excluded licence class.
SELECT CAST(count(*) AS BIGINT) AS unit_count
FROM (
    SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR
    FROM units u
    JOIN persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
    WHERE u.VEH_HNR_FL = 'Y' AND p.PRSN_TYPE_ID = 'DRIVER'
      AND p.DRVR_LIC_CLS_ID NOT IN ('NA', 'UNKNOWN', 'UNLICENSED')
) t
