-- uses: views
WITH active AS (
    SELECT DISTINCT visit_day, ar, mid, min(visit_day) OVER (PARTITION BY ar, mid) AS first_day
    FROM views
    WHERE is_entry
)
SELECT d.visit_day, d.ar, count(*) FILTER (a.visit_day = d.visit_day) AS day_ct, count(DISTINCT mid) AS week_ct,
       count(*) FILTER (a.first_day = d.visit_day) AS first_seen_ct, day_ct / week_ct AS stickiness
FROM (SELECT DISTINCT visit_day, ar FROM active) d
JOIN active a ON a.ar IS NOT DISTINCT FROM d.ar AND a.visit_day BETWEEN d.visit_day - 6 AND d.visit_day
GROUP BY d.visit_day, d.ar
