-- Summed injury totals per make.
SELECT VEH_MAKE_ID, CAST(sum(INCAP_INJRY_CNT + NONINCAP_INJRY_CNT + POSS_INJRY_CNT + DEATH_CNT) AS BIGINT) AS injuries
FROM units GROUP BY VEH_MAKE_ID
