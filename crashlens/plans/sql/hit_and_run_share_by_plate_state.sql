-- Per plate state, units with a known hit-and-run flag and the share flagged Y.
SELECT VEH_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS BIGINT) AS hit_and_run,
       CAST(count(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS DOUBLE) / count(*) AS share
FROM units
WHERE VEH_HNR_FL IN ('Y', 'N')
GROUP BY VEH_LIC_STATE_ID
