-- Files, lines and late lines per table kind and extract date, first arrivals only.
WITH first AS (
    SELECT file_name, line_no, min(arrived_at) AS arrived_at
    FROM feed_lines
    WHERE line_no > 1
    GROUP BY file_name, line_no
)
SELECT split_part(file_name, '_', 1) AS table_name,
       CAST(strptime(split_part(file_name, '_', 2), '%Y%m%d') AS DATE) AS extract_date,
       CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE epoch(arrived_at) >=
            epoch(CAST(strptime(split_part(file_name, '_', 2), '%Y%m%d') AS DATE) + INTERVAL 2 DAY)) AS BIGINT) AS late_lines
FROM first
GROUP BY ALL
