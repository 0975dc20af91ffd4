-- Crashes whose male deaths sum above two.
SELECT CRASH_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS males_killed
FROM persons WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 0
GROUP BY CRASH_ID HAVING sum(DEATH_CNT) > 2
