-- Distinct person keys among speeding charges.
SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM charges WHERE CHARGE LIKE '%SPEED%'
