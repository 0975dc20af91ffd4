-- Recorded times of death as minutes after midnight.
WITH t AS (
    SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_DEATH_TIME,
           regexp_replace(PRSN_DEATH_TIME, '^\s+|\s+$', '', 'g') AS s
    FROM persons
    WHERE PRSN_DEATH_TIME IS NOT NULL
)
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_DEATH_TIME,
       CAST(CASE
           WHEN regexp_full_match(s, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
               THEN CAST(split_part(s, ':', 1) AS INTEGER) * 60 + CAST(split_part(s, ':', 2) AS INTEGER)
           WHEN regexp_full_match(s, '(0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]')
               THEN (CAST(split_part(s, ':', 1) AS INTEGER) % 12
                     + CASE WHEN upper(right(s, 2)) = 'PM' THEN 12 ELSE 0 END) * 60
                    + CAST(substr(split_part(s, ':', 2), 1, 2) AS INTEGER)
       END AS INTEGER) AS minutes
FROM t
