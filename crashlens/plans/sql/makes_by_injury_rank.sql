-- Makes ranked third to fifth by summed injuries plus deaths.
SELECT VEH_MAKE_ID, CAST(rn AS INTEGER) AS rn
FROM (
    SELECT VEH_MAKE_ID,
           row_number() OVER (ORDER BY injuries DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST) AS rn
    FROM (
        SELECT VEH_MAKE_ID,
               sum(INCAP_INJRY_CNT + NONINCAP_INJRY_CNT + POSS_INJRY_CNT + DEATH_CNT) AS injuries
        FROM units
        GROUP BY VEH_MAKE_ID
    ) s
) r
WHERE rn BETWEEN 3 AND 5
