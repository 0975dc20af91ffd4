-- The five makes with most injuries, numbered.
SELECT VEH_MAKE_ID, injuries, CAST(row_number() OVER (ORDER BY injuries DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rn
FROM (
    SELECT VEH_MAKE_ID, CAST(sum(INCAP_INJRY_CNT + NONINCAP_INJRY_CNT + POSS_INJRY_CNT + DEATH_CNT) AS BIGINT) AS injuries
    FROM units GROUP BY VEH_MAKE_ID
) s
QUALIFY rn <= 5
