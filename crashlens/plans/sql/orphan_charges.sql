-- Charge keys whose charged person is missing from persons.
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CAST(count(*) AS BIGINT) AS rows
FROM charges c
WHERE NOT EXISTS (
    SELECT 1 FROM persons p
    WHERE p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR
)
GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR
