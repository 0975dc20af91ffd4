-- Units, injuries and deaths by body style and make, with subtotals and a total.
SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, 0 AS level, CAST(count(*) AS BIGINT) AS units,
       CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS injuries, CAST(sum(DEATH_CNT) AS BIGINT) AS deaths
FROM units GROUP BY VEH_BODY_STYL_ID, VEH_MAKE_ID
UNION ALL
SELECT VEH_BODY_STYL_ID, NULL, 1, CAST(count(*) AS BIGINT),
       CAST(sum(TOT_INJRY_CNT) AS BIGINT), CAST(sum(DEATH_CNT) AS BIGINT)
FROM units GROUP BY VEH_BODY_STYL_ID
UNION ALL
SELECT NULL, NULL, 2, CAST(count(*) AS BIGINT),
       CAST(sum(TOT_INJRY_CNT) AS BIGINT), CAST(sum(DEATH_CNT) AS BIGINT)
FROM units
