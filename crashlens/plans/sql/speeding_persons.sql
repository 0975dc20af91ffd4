-- Distinct person keys with at least one speeding charge.
SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR
FROM charges
WHERE CHARGE LIKE '%SPEED%'
