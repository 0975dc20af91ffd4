-- Crashes grouped into components linked by shared valid VINs.
WITH RECURSIVE valid AS (
    SELECT CRASH_ID, VIN
    FROM (
        SELECT CRASH_ID, VIN,
               list_sum(list_transform(range(1, 18), lambda i:
                   TRY_CAST(substr(translate(VIN, 'ABCDEFGHJKLMNPRSTUVWXYZ', '12345678123457923456789'), i, 1) AS INTEGER)
                   * [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2][i])) % 11 AS r
        FROM units
        WHERE CRASH_ID IS NOT NULL AND VIN IS NOT NULL AND length(VIN) = 17
          AND regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}') AND VIN <> repeat(substr(VIN, 1, 1), 17)
    ) s
    WHERE substr(VIN, 9, 1) = CASE WHEN r = 10 THEN 'X' ELSE CAST(r AS VARCHAR) END
),
edges AS (
    SELECT DISTINCT a.CRASH_ID AS x, b.CRASH_ID AS y FROM valid a JOIN valid b ON a.VIN = b.VIN
),
reach(x, y) AS (
    SELECT x, y FROM edges
    UNION
    SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x
),
nodes AS (SELECT DISTINCT CRASH_ID FROM units WHERE CRASH_ID IS NOT NULL),
labelled AS (
    SELECT n.CRASH_ID, least(n.CRASH_ID, coalesce(min(r.y), n.CRASH_ID)) AS component_id
    FROM nodes n LEFT JOIN reach r ON r.x = n.CRASH_ID
    GROUP BY n.CRASH_ID
)
SELECT CRASH_ID, component_id, CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM labelled
