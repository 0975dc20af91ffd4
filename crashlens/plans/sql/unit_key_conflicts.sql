-- Unit keys carrying more than one different version of the unit row.
SELECT CRASH_ID, UNIT_NBR, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM (
    SELECT *, count(*) AS n FROM units
    WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
    GROUP BY ALL
) v
GROUP BY CRASH_ID, UNIT_NBR
HAVING count(*) >= 2
