-- Top five driver ZIP codes by crashes where a car unit lists an alcohol-related factor.
SELECT p.DRVR_ZIP, CAST(count(DISTINCT p.CRASH_ID) AS BIGINT) AS crash_count
FROM units u
JOIN persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_BODY_STYL_ID LIKE '%CAR%'
  AND (u.CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR u.CONTRIB_FACTR_1_ID LIKE '%DRINKING%'
    OR u.CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%' OR u.CONTRIB_FACTR_2_ID LIKE '%DRINKING%'
    OR u.CONTRIB_FACTR_P1_ID LIKE '%ALCOHOL%' OR u.CONTRIB_FACTR_P1_ID LIKE '%DRINKING%')
  AND p.PRSN_TYPE_ID = 'DRIVER'
GROUP BY p.DRVR_ZIP
ORDER BY crash_count DESC, p.DRVR_ZIP ASC NULLS LAST
LIMIT 5
