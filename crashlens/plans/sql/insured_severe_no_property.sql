-- Crashes with a NULL damaged-property row, a unit above level four on both
-- scales and an insured car unit.
WITH lv AS (
    SELECT CRASH_ID, VEH_BODY_STYL_ID, FIN_RESP_TYPE_ID,
           TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0), '') AS INTEGER) AS l1,
           TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0), '') AS INTEGER) AS l2
    FROM units
)
SELECT CAST(count(DISTINCT d.CRASH_ID) AS BIGINT) AS crash_count
FROM damages d
JOIN lv a ON a.CRASH_ID = d.CRASH_ID AND a.l1 > 4 AND a.l2 > 4
JOIN lv b ON b.CRASH_ID = d.CRASH_ID AND b.VEH_BODY_STYL_ID LIKE '%CAR%' AND b.FIN_RESP_TYPE_ID <> 'NA'
WHERE d.DAMAGED_PROPERTY IS NULL
