-- Drivers whose licence class is present and not excluded.
SELECT * FROM persons
WHERE PRSN_TYPE_ID = 'DRIVER' AND DRVR_LIC_CLS_ID NOT IN ('NA', 'UNKNOWN', 'UNLICENSED')
