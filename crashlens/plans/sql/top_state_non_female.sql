-- Licence state with most person rows of known, non-female gender.
SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS count
FROM persons
WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
LIMIT 1
