-- Person rows of known, non-female gender.
SELECT * FROM persons WHERE PRSN_GNDR_ID <> 'FEMALE'
