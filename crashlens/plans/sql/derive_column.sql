-- Unit rows with their injury total appended.
SELECT *, INCAP_INJRY_CNT + NONINCAP_INJRY_CNT + POSS_INJRY_CNT + DEATH_CNT AS injury_total FROM units
