-- Killed persons per hour of the recorded time of death.
WITH t AS (
    SELECT regexp_replace(PRSN_DEATH_TIME, '^\s+|\s+$', '', 'g') AS s
    FROM persons
    WHERE PRSN_INJRY_SEV_ID = 'KILLED'
)
SELECT CAST(CASE
           WHEN regexp_full_match(s, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN CAST(split_part(s, ':', 1) AS INTEGER)
           WHEN regexp_full_match(s, '(0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]')
               THEN CAST(split_part(s, ':', 1) AS INTEGER) % 12 + CASE WHEN upper(right(s, 2)) = 'PM' THEN 12 ELSE 0 END
       END AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS killed
FROM t
GROUP BY 1
