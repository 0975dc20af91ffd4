-- Crashes whose summed male deaths exceed two.
SELECT CAST(count(*) AS BIGINT) AS crash_count
FROM (
    SELECT CRASH_ID, sum(DEATH_CNT) AS male_deaths
    FROM persons
    WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 0
    GROUP BY CRASH_ID
) t
WHERE male_deaths > 2
