-- Top five makes of licensed speeding drivers' units with a top-10 colour and a
-- top-25 speeding driver state.
WITH speeders AS (
    SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM charges WHERE CHARGE LIKE '%SPEED%'
),
states AS (
    SELECT p.DRVR_LIC_STATE_ID AS state
    FROM charges c
    JOIN persons p ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
    WHERE c.CHARGE LIKE '%SPEED%'
    GROUP BY p.DRVR_LIC_STATE_ID
    ORDER BY count(*) DESC, p.DRVR_LIC_STATE_ID ASC NULLS LAST
    LIMIT 25
),
colors AS (
    SELECT VEH_COLOR_ID AS color
    FROM units
    GROUP BY VEH_COLOR_ID
    ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST
    LIMIT 10
)
SELECT u.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS count
FROM speeders s
JOIN persons p ON s.CRASH_ID = p.CRASH_ID AND s.UNIT_NBR = p.UNIT_NBR AND s.PRSN_NBR = p.PRSN_NBR
JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.DRVR_LIC_TYPE_ID = 'DRIVER LICENSE'
  AND u.VEH_COLOR_ID IN (SELECT color FROM colors)
  AND p.DRVR_LIC_STATE_ID IN (SELECT state FROM states)
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
