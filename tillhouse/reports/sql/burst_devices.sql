-- uses: views
SELECT mid, max(recent_ct) AS peak_ct, first(ts ORDER BY recent_ct DESC, ts) AS peak_ts, count(*) AS view_ct,
       count(DISTINCT uid) AS user_ct
FROM (SELECT *, count(*) OVER (PARTITION BY mid ORDER BY ts RANGE 59999 PRECEDING) AS recent_ct FROM views)
GROUP BY mid
HAVING peak_ct >= 60
