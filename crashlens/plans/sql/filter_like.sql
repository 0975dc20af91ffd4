-- Unit rows whose body style matches MOTORCYCLE.
SELECT * FROM units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'
