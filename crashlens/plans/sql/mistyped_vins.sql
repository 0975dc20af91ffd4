-- Malformed VINs and the valid ones that are one edit away.
WITH v AS (
    SELECT VIN, count(*) AS n,
           list_sum(list_transform(range(1, 18), lambda i:
               TRY_CAST(substr(translate(VIN, 'ABCDEFGHJKLMNPRSTUVWXYZ', '12345678123457923456789'), i, 1) AS INTEGER)
               * [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2][i])) % 11 AS r
    FROM units WHERE VIN IS NOT NULL GROUP BY VIN
),
s AS (
    SELECT VIN, n, regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}') AS formed, VIN = repeat(substr(VIN, 1, 1), 17) AS placeholder,
           substr(VIN, 9, 1) = CASE WHEN r = 10 THEN 'X' ELSE CAST(r AS VARCHAR) END AS checked
    FROM v
),
bad AS (SELECT VIN, n FROM s WHERE NOT formed OR (NOT placeholder AND NOT checked)),
good AS (SELECT VIN, n FROM s WHERE formed AND NOT placeholder AND checked)
SELECT b.VIN, g.VIN AS valid_vin, CAST(b.n AS BIGINT) AS rows, CAST(g.n AS BIGINT) AS valid_rows
FROM bad b LEFT JOIN good g ON length(b.VIN) BETWEEN 16 AND 18 AND levenshtein(b.VIN, g.VIN) = 1
