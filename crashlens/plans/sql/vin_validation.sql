-- Every distinct VIN with its row count and validation status.
WITH v AS (
    SELECT VIN, count(*) AS n FROM units WHERE VIN IS NOT NULL GROUP BY VIN
),
s AS (
    SELECT VIN, n,
           list_sum(list_transform(range(1, 18), lambda i:
               TRY_CAST(substr(translate(VIN, 'ABCDEFGHJKLMNPRSTUVWXYZ', '12345678123457923456789'), i, 1) AS INTEGER)
               * [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2][i])) % 11 AS r
    FROM v
)
SELECT VIN, CAST(n AS BIGINT) AS rows,
       CASE
           WHEN length(VIN) <> 17 THEN 'length'
           WHEN NOT regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}') THEN 'character'
           WHEN VIN = repeat(substr(VIN, 1, 1), 17) THEN 'placeholder'
           WHEN substr(VIN, 9, 1) <> CASE WHEN r = 10 THEN 'X' ELSE CAST(r AS VARCHAR) END THEN 'check_digit'
           ELSE 'valid'
       END AS status
FROM s
