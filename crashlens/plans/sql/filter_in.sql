-- Licensed drivers whose licence state is one of the 25 top speeding states.
WITH states AS (
    SELECT p.DRVR_LIC_STATE_ID AS state
    FROM charges c
    JOIN persons p ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
    WHERE c.CHARGE LIKE '%SPEED%'
    GROUP BY p.DRVR_LIC_STATE_ID
    ORDER BY count(*) DESC, p.DRVR_LIC_STATE_ID ASC NULLS LAST
    LIMIT 25
)
SELECT * FROM persons
WHERE PRSN_TYPE_ID = 'DRIVER' AND DRVR_LIC_TYPE_ID = 'DRIVER LICENSE'
  AND DRVR_LIC_STATE_ID IN (SELECT state FROM states)
