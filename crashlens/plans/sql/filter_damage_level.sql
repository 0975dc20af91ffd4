-- Unit rows with both damage levels above four.
SELECT * FROM units
WHERE TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0), '') AS INTEGER) > 4
  AND TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0), '') AS INTEGER) > 4
