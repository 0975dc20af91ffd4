-- Unit rows whose colour is one of the ten most frequent.
SELECT * FROM units
WHERE VEH_COLOR_ID IN (
    SELECT VEH_COLOR_ID FROM units GROUP BY VEH_COLOR_ID
    ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10)
