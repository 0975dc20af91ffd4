-- Number of speeding charge rows.
SELECT CAST(count(*) AS BIGINT) AS row_count FROM charges WHERE CHARGE LIKE '%SPEED%'
