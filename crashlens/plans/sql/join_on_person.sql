-- Speeding charges joined to the charged person's rows.
SELECT c.CRASH_ID, c.UNIT_NBR, c.PRSN_NBR, c.CHARGE, p.DRVR_LIC_STATE_ID
FROM charges c
JOIN persons p ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
WHERE c.CHARGE LIKE '%SPEED%'
