-- Distinct crash ids in units.
SELECT CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crash_count FROM units
