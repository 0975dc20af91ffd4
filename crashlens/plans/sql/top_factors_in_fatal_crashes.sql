-- Ten most frequent primary contributing factors on units of fatal crashes.
SELECT CONTRIB_FACTR_1_ID, CAST(count(*) AS BIGINT) AS count
FROM units
WHERE CRASH_ID IN (SELECT CRASH_ID FROM persons WHERE DEATH_CNT > 0 AND CRASH_ID IS NOT NULL)
GROUP BY CONTRIB_FACTR_1_ID
ORDER BY count DESC, CONTRIB_FACTR_1_ID ASC NULLS LAST
LIMIT 10
