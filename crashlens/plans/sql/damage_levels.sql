-- Numeric levels of both damage-scale labels of every unit row.
SELECT CRASH_ID, UNIT_NBR,
       TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0), '') AS INTEGER) AS level_1,
       TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0), '') AS INTEGER) AS level_2
FROM units
