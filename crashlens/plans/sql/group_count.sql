-- Non-female person rows per licence state.
SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS count FROM persons
WHERE PRSN_GNDR_ID <> 'FEMALE' GROUP BY DRVR_LIC_STATE_ID
