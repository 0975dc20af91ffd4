-- Deaths in the current version of each person record, by the week of the file it came in.
WITH lines AS (
    SELECT file_name, line_no, min(arrived_at) AS arrived_at,
           list_transform(regexp_extract_all(',' || arg_min(line, arrived_at), ',("[^"]*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN f[2:-2] ELSE f END) AS f
    FROM feed_lines
    WHERE file_name LIKE 'persons\_%' ESCAPE '\' AND line_no > 1
    GROUP BY file_name, line_no
),
-- Fields 2, 3, 7 and 22 to 28 are whole numbers, field 17 is a decimal number.
records AS (
    SELECT *, row_number() OVER (
        PARTITION BY f[1], TRY_CAST(f[2] AS INTEGER), TRY_CAST(f[3] AS INTEGER)
        ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS nth
    FROM lines
    WHERE len(f) = 32 AND f[1] <> '' AND f[2] <> '' AND f[3] <> ''
      AND len(list_filter([f[2], f[3], f[7]] || f[22:28],
              lambda x: x <> '' AND NOT (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))) = 0
      AND (f[17] = '' OR regexp_full_match(f[17], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
),
winners AS (
    SELECT date_trunc('week', try_strptime(regexp_extract(file_name, '^[^_]*_([0-9]{8})', 1), '%Y%m%d'))::DATE AS week,
           greatest(coalesce(TRY_CAST(f[28] AS INTEGER), 0), 0) AS deaths
    FROM records WHERE nth = 1
),
weeks AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM winners
),
filled AS (
    SELECT week, count(deaths) AS persons, coalesce(sum(deaths), 0)::BIGINT AS deaths
    FROM weeks LEFT JOIN winners USING (week) GROUP BY week
)
SELECT week, persons, deaths,
       CASE WHEN row_number() OVER (ORDER BY week) > 8
            THEN avg(deaths) OVER (ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) END AS baseline
FROM filled
