-- One row per crash with counts of its units, persons, deaths, charges and damages.
WITH ids AS (
    SELECT CRASH_ID FROM units WHERE CRASH_ID IS NOT NULL
    UNION SELECT CRASH_ID FROM persons WHERE CRASH_ID IS NOT NULL
    UNION SELECT CRASH_ID FROM charges WHERE CRASH_ID IS NOT NULL
    UNION SELECT CRASH_ID FROM damages WHERE CRASH_ID IS NOT NULL
),
u AS (SELECT CRASH_ID, count(*) AS n, count(DISTINCT UNIT_NBR) AS d FROM units GROUP BY CRASH_ID),
p AS (SELECT CRASH_ID, count(*) AS n, coalesce(sum(DEATH_CNT), 0) AS deaths FROM persons GROUP BY CRASH_ID),
c AS (SELECT CRASH_ID, count(*) AS n FROM charges GROUP BY CRASH_ID),
d AS (SELECT CRASH_ID, count(*) AS n FROM damages GROUP BY CRASH_ID)
SELECT ids.CRASH_ID,
       CAST(coalesce(u.n, 0) AS BIGINT) AS units_rows,
       CAST(coalesce(u.d, 0) AS BIGINT) AS distinct_units,
       CAST(coalesce(p.n, 0) AS BIGINT) AS persons_rows,
       CAST(coalesce(p.deaths, 0) AS BIGINT) AS deaths,
       CAST(coalesce(c.n, 0) AS BIGINT) AS charges_rows,
       CAST(coalesce(d.n, 0) AS BIGINT) AS damages_rows
FROM ids
LEFT JOIN u ON u.CRASH_ID = ids.CRASH_ID
LEFT JOIN p ON p.CRASH_ID = ids.CRASH_ID
LEFT JOIN c ON c.CRASH_ID = ids.CRASH_ID
LEFT JOIN d ON d.CRASH_ID = ids.CRASH_ID
