-- Damages rows with no recorded property.
SELECT * FROM damages WHERE DAMAGED_PROPERTY IS NULL
