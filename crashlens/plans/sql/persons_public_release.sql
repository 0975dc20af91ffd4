-- Persons and deaths in groups of at least ten people, by ever wider ZIP areas.
WITH people AS (
    SELECT CASE WHEN PRSN_AGE BETWEEN 0 AND 120 THEN PRSN_AGE // 10 * 10 END AS age_band,
           PRSN_GNDR_ID, PRSN_ETHNICITY_ID,
           CASE WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}(-[0-9]{4})?') THEN left(DRVR_ZIP, 5) END AS zip,
           (CRASH_ID, UNIT_NBR, PRSN_NBR) AS person,
           coalesce(PRSN_INJRY_SEV_ID = 'KILLED', FALSE) AS dead
    FROM persons
    WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL
),
by_zip AS (
    SELECT age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip AS zip_area,
           count(DISTINCT person) AS persons, count(DISTINCT person) FILTER (WHERE dead) AS killed
    FROM people WHERE zip IS NOT NULL GROUP BY ALL HAVING count(DISTINCT person) >= 10
),
after_zip AS (
    SELECT * FROM people p WHERE NOT EXISTS (
        SELECT 1 FROM by_zip g
        WHERE g.zip_area = p.zip AND g.age_band IS NOT DISTINCT FROM p.age_band
          AND g.PRSN_GNDR_ID IS NOT DISTINCT FROM p.PRSN_GNDR_ID
          AND g.PRSN_ETHNICITY_ID IS NOT DISTINCT FROM p.PRSN_ETHNICITY_ID)
),
by_area AS (
    SELECT age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, left(zip, 3) AS zip_area,
           count(DISTINCT person) AS persons, count(DISTINCT person) FILTER (WHERE dead) AS killed
    FROM after_zip WHERE zip IS NOT NULL GROUP BY ALL HAVING count(DISTINCT person) >= 10
),
after_area AS (
    SELECT * FROM after_zip p WHERE NOT EXISTS (
        SELECT 1 FROM by_area g
        WHERE g.zip_area = left(p.zip, 3) AND g.age_band IS NOT DISTINCT FROM p.age_band
          AND g.PRSN_GNDR_ID IS NOT DISTINCT FROM p.PRSN_GNDR_ID
          AND g.PRSN_ETHNICITY_ID IS NOT DISTINCT FROM p.PRSN_ETHNICITY_ID)
)
SELECT * FROM by_zip
UNION ALL
SELECT * FROM by_area
UNION ALL
SELECT age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, NULL AS zip_area,
       count(DISTINCT person) AS persons, count(DISTINCT person) FILTER (WHERE dead) AS killed
FROM after_area GROUP BY ALL HAVING count(DISTINCT person) >= 10
