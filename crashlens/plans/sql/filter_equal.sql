-- Person rows whose alcohol result is exactly Positive.
SELECT * FROM persons WHERE PRSN_ALC_RSLT_ID = 'Positive'
