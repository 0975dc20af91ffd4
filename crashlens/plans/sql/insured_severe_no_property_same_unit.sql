-- Crashes with one insured car unit damaged above level four on both scales and
-- no damages row showing property.
SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS crash_count
FROM units u
WHERE u.CRASH_ID IS NOT NULL
  AND TRY_CAST(NULLIF(regexp_extract(u.VEH_DMAG_SCL_1_ID, '[0-9]+', 0), '') AS INTEGER) > 4
  AND TRY_CAST(NULLIF(regexp_extract(u.VEH_DMAG_SCL_2_ID, '[0-9]+', 0), '') AS INTEGER) > 4
  AND u.VEH_BODY_STYL_ID LIKE '%CAR%'
  AND u.FIN_RESP_TYPE_ID <> 'NA'
  AND NOT EXISTS (
      SELECT 1 FROM damages d
      WHERE d.CRASH_ID = u.CRASH_ID
        AND upper(trim(d.DAMAGED_PROPERTY)) IS NOT NULL
        AND upper(trim(d.DAMAGED_PROPERTY)) NOT IN ('', 'NONE', 'NO DAMAGE')
  )
