-- Deaths in each vehicle make against those expected from the body styles and model years of its units.
WITH counted AS (SELECT * FROM units WHERE DEATH_CNT >= 0),
rated AS (
    SELECT VEH_MAKE_ID, DEATH_CNT, avg(DEATH_CNT) OVER (PARTITION BY VEH_BODY_STYL_ID, VEH_MOD_YEAR) AS rate
    FROM counted
)
SELECT VEH_MAKE_ID, count(*) AS units, CAST(sum(DEATH_CNT) AS BIGINT) AS deaths, sum(rate) AS expected,
       CASE WHEN sum(rate) > 0 THEN sum(DEATH_CNT) / sum(rate) END AS ratio
FROM rated GROUP BY VEH_MAKE_ID
