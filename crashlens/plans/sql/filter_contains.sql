-- Charge rows whose text contains SPEED.
SELECT * FROM charges WHERE CHARGE LIKE '%SPEED%'
