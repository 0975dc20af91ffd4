-- Per driver licence state, crashes in which no person row is female.
WITH ok AS (
    SELECT CRASH_ID
    FROM persons
    WHERE CRASH_ID IS NOT NULL
    GROUP BY CRASH_ID
    HAVING count(*) FILTER (WHERE PRSN_GNDR_ID = 'FEMALE') = 0
)
SELECT DRVR_LIC_STATE_ID, CAST(count(DISTINCT p.CRASH_ID) AS BIGINT) AS crash_count
FROM persons p
JOIN ok ON ok.CRASH_ID = p.CRASH_ID
WHERE DRVR_LIC_STATE_ID IS NOT NULL
GROUP BY DRVR_LIC_STATE_ID
