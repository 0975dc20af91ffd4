-- Unit rows whose body style contains MOTORCYCLE.
SELECT CAST(count(*) AS BIGINT) AS unit_count
FROM units
WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'
