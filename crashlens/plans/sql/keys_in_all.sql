-- Crash ids present in all three filtered inputs of the severe, insured, no-property count.
SELECT DISTINCT d.CRASH_ID
FROM damages d
WHERE d.DAMAGED_PROPERTY IS NULL AND d.CRASH_ID IS NOT NULL
  AND d.CRASH_ID IN (
      SELECT CRASH_ID FROM units
      WHERE TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0), '') AS INTEGER) > 4
        AND TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0), '') AS INTEGER) > 4)
  AND d.CRASH_ID IN (
      SELECT CRASH_ID FROM units WHERE VEH_BODY_STYL_ID LIKE '%CAR%' AND FIN_RESP_TYPE_ID <> 'NA')
