-- Distinct motorcycle units with at least one charge against someone of the unit.
SELECT CAST(count(*) AS BIGINT) AS unit_count
FROM (
    SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR
    FROM units u
    JOIN charges c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
    WHERE u.VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'
) t
