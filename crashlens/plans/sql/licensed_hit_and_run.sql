-- Driver-unit pairs with a non-excluded licence class on a hit-and-run unit.
SELECT CAST(count(*) AS BIGINT) AS unit_count
FROM persons p
JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_TYPE_ID = 'DRIVER'
  AND p.DRVR_LIC_CLS_ID NOT IN ('NA', 'UNKNOWN', 'UNLICENSED')
  AND u.VEH_HNR_FL = 'Y'
