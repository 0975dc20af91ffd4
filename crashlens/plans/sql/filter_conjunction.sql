-- Drivers killed with the airbag not deployed.
SELECT * FROM persons
WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND PRSN_TYPE_ID = 'DRIVER'
