-- Valid VINs seen in at least two crashes.
WITH s AS (
    SELECT VIN, CRASH_ID,
           list_sum(list_transform(range(1, 18), lambda i:
               TRY_CAST(substr(translate(VIN, 'ABCDEFGHJKLMNPRSTUVWXYZ', '12345678123457923456789'), i, 1) AS INTEGER)
               * [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2][i])) % 11 AS r
    FROM units
    WHERE VIN IS NOT NULL AND length(VIN) = 17 AND regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}')
      AND VIN <> repeat(substr(VIN, 1, 1), 17)
)
SELECT VIN, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes, CAST(count(*) AS BIGINT) AS rows
FROM s
WHERE substr(VIN, 9, 1) = CASE WHEN r = 10 THEN 'X' ELSE CAST(r AS VARCHAR) END
GROUP BY VIN
HAVING count(DISTINCT CRASH_ID) >= 2
