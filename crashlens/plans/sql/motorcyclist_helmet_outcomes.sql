-- Motorcycle drivers per helmet status and the share killed.
SELECT PRSN_HELMET_ID,
       CAST(count(*) AS BIGINT) AS riders,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS killed,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS DOUBLE) / count(*) AS killed_share
FROM persons
WHERE PRSN_TYPE_ID = 'DRIVER OF MOTORCYCLE TYPE VEHICLE'
GROUP BY PRSN_HELMET_ID
