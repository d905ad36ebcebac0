-- uses: views
WITH RECURSIVE devices AS (SELECT mid, count(DISTINCT nullif(uid, '')) > 10 AS is_shared FROM views GROUP BY mid),
links AS (SELECT DISTINCT mid, uid FROM views JOIN devices USING (mid) WHERE uid <> '' AND NOT is_shared),
reachable (mid, origin) AS (
    SELECT mid, mid FROM devices
    UNION
    SELECT far.mid, origin FROM reachable JOIN links near USING (mid) JOIN links far USING (uid) WHERE origin < far.mid
),
placed AS (SELECT mid, min(origin) AS visitor_id FROM reachable GROUP BY mid),
sizes AS (
    SELECT visitor_id, count(DISTINCT mid) AS device_ct, count(DISTINCT uid) AS user_ct
    FROM placed LEFT JOIN links USING (mid)
    GROUP BY visitor_id
)
SELECT mid, is_shared, visitor_id, device_ct, user_ct FROM devices JOIN placed USING (mid) JOIN sizes USING (visitor_id)
