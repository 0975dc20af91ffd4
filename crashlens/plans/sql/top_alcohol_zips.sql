-- Top five driver ZIP codes among persons testing exactly Positive for alcohol.
SELECT DRVR_ZIP, CAST(count(*) AS BIGINT) AS count
FROM persons
WHERE PRSN_ALC_RSLT_ID = 'Positive'
GROUP BY DRVR_ZIP
ORDER BY count DESC, DRVR_ZIP ASC NULLS LAST
LIMIT 5
