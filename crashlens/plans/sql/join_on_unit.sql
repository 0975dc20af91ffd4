-- Killed drivers with no airbag deployed joined to their own unit rows.
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_TYPE_ID, u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID
FROM persons p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND p.PRSN_TYPE_ID = 'DRIVER'
