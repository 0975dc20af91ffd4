-- Person-unit pairs of each crash.
SELECT p.CRASH_ID, CAST(count(*) AS BIGINT) AS pairs
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID
GROUP BY p.CRASH_ID
