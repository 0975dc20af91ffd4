-- Per unit row, injuries plus deaths, NULL when any term is NULL.
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID,
       CAST(INCAP_INJRY_CNT + NONINCAP_INJRY_CNT + POSS_INJRY_CNT + DEATH_CNT AS INTEGER) AS injury_total
FROM units
