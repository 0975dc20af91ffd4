-- Charges and distinct charged persons per normalised charge text.
SELECT charge_norm, CAST(count(*) AS BIGINT) AS charges,
       CAST(count(DISTINCT CASE WHEN CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL
                                THEN (CRASH_ID, UNIT_NBR, PRSN_NBR) END) AS BIGINT) AS persons
FROM (
    SELECT *, upper(regexp_replace(regexp_replace(CHARGE, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS charge_norm
    FROM charges
) t
GROUP BY charge_norm
