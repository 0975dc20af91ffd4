-- Per driver unit, the sorted distinct endorsements and restrictions.
WITH keys AS (
    SELECT CRASH_ID, UNIT_NBR FROM endorsements WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
    UNION
    SELECT CRASH_ID, UNIT_NBR FROM restrictions WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
),
e AS (
    SELECT CRASH_ID, UNIT_NBR, list_sort(list(DISTINCT DRVR_LIC_ENDORS_ID) FILTER (WHERE DRVR_LIC_ENDORS_ID IS NOT NULL)) AS v
    FROM endorsements GROUP BY CRASH_ID, UNIT_NBR
),
r AS (
    SELECT CRASH_ID, UNIT_NBR, list_sort(list(DISTINCT DRVR_LIC_RESTRIC_ID) FILTER (WHERE DRVR_LIC_RESTRIC_ID IS NOT NULL)) AS v
    FROM restrictions GROUP BY CRASH_ID, UNIT_NBR
)
SELECT k.CRASH_ID, k.UNIT_NBR,
       coalesce(e.v, []::VARCHAR[]) AS endorsements,
       coalesce(r.v, []::VARCHAR[]) AS restrictions
FROM keys k
LEFT JOIN e ON e.CRASH_ID = k.CRASH_ID AND e.UNIT_NBR = k.UNIT_NBR
LEFT JOIN r ON r.CRASH_ID = k.CRASH_ID AND r.UNIT_NBR = k.UNIT_NBR
