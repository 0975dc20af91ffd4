-- Person rows per restraint, counted by injury severity.
SELECT PRSN_REST_ID,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS killed,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'INCAPACITATING INJURY') AS BIGINT) AS incapacitating,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'NON-INCAPACITATING INJURY') AS BIGINT) AS non_incapacitating,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'POSSIBLE INJURY') AS BIGINT) AS possible,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'NOT INJURED') AS BIGINT) AS not_injured,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID IS NULL OR PRSN_INJRY_SEV_ID NOT IN
            ('KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY', 'NOT INJURED')) AS BIGINT) AS other
FROM persons
GROUP BY PRSN_REST_ID
