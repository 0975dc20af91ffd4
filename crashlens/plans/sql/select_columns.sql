-- Person-key columns of every speeding charge, repeats kept.
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR FROM charges WHERE CHARGE LIKE '%SPEED%'
