-- Person keys whose unit is missing from units, with the number of such rows.
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CAST(count(*) AS BIGINT) AS rows
FROM persons p
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR
