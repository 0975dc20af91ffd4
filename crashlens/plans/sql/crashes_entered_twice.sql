-- Pairs of crashes that share a vehicle and at least half of their vehicles and damaged property.
WITH v AS (
    SELECT DISTINCT CRASH_ID, VIN,
           list_sum(list_transform(range(1, 18), lambda i:
               TRY_CAST(substr(translate(VIN, 'ABCDEFGHJKLMNPRSTUVWXYZ', '12345678123457923456789'), i, 1) AS INTEGER)
               * [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2][i])) % 11 AS r
    FROM units WHERE CRASH_ID IS NOT NULL AND regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}')
),
m AS (
    SELECT CRASH_ID, 'vin' AS kind, VIN AS member FROM v
    WHERE VIN <> repeat(substr(VIN, 1, 1), 17) AND substr(VIN, 9, 1) = CASE WHEN r = 10 THEN 'X' ELSE CAST(r AS VARCHAR) END
    UNION ALL
    SELECT DISTINCT CRASH_ID, 'property', DAMAGED_PROPERTY FROM damages
    WHERE DAMAGED_PROPERTY IS NOT NULL AND CRASH_ID IN (SELECT CRASH_ID FROM units)
),
n AS (SELECT CRASH_ID, count(*) AS size FROM m GROUP BY CRASH_ID),
linked AS (
    SELECT DISTINCT a.CRASH_ID, b.CRASH_ID AS other FROM m a JOIN m b USING (kind, member)
    WHERE a.kind = 'vin' AND a.CRASH_ID < b.CRASH_ID
),
shared AS (
    SELECT l.CRASH_ID, l.other, count(*) FILTER (a.kind = 'vin') AS vins, count(*) FILTER (a.kind = 'property') AS properties
    FROM linked l JOIN m a ON a.CRASH_ID = l.CRASH_ID JOIN m b ON b.CRASH_ID = l.other AND b.kind = a.kind AND b.member = a.member
    GROUP BY l.CRASH_ID, l.other
)
SELECT s.CRASH_ID, other AS other_crash_id, vins AS shared_vins, properties AS shared_properties,
       (vins + properties) / (x.size + y.size - vins - properties) AS likeness
FROM shared s JOIN n x ON x.CRASH_ID = s.CRASH_ID JOIN n y ON y.CRASH_ID = other
WHERE 2 * (vins + properties) >= x.size + y.size - vins - properties
