-- Every charges feed data line parsed into the five declared charges columns.
WITH lines AS (
    SELECT file_name, line_no, arrived_at, line, split_part(file_name, '_', 1) AS table_name,
           list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN f[2:-2] ELSE f END) AS f
    FROM feed_lines
    WHERE line_no > 1
)
SELECT file_name, line_no, arrived_at,
       NULLIF(f[1], '') AS CRASH_ID,
       CASE WHEN (regexp_full_match(NULLIF(f[2], ''), '[+-]?[0-9]+') AND TRY_CAST(NULLIF(f[2], '') AS INTEGER) IS NOT NULL) THEN TRY_CAST(NULLIF(f[2], '') AS INTEGER) END AS UNIT_NBR,
       CASE WHEN (regexp_full_match(NULLIF(f[3], ''), '[+-]?[0-9]+') AND TRY_CAST(NULLIF(f[3], '') AS INTEGER) IS NOT NULL) THEN TRY_CAST(NULLIF(f[3], '') AS INTEGER) END AS PRSN_NBR,
       NULLIF(f[4], '') AS CHARGE,
       NULLIF(f[5], '') AS CITATION_NBR
FROM lines
WHERE table_name = 'charges' AND line <> ''
