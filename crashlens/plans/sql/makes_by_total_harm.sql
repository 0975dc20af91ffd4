-- Every make ranked by injuries plus deaths, missing counts taken as zero.
SELECT VEH_MAKE_ID, CAST(harm AS BIGINT) AS harm,
       CAST(row_number() OVER (ORDER BY harm DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rn
FROM (
    SELECT VEH_MAKE_ID, sum(coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0)) AS harm
    FROM units
    GROUP BY VEH_MAKE_ID
) t
