-- uses: flagged_views
window_stats AS (
    SELECT CAST(opens AS VARCHAR) AS stt, CAST(opens + INTERVAL 10 SECOND AS VARCHAR) AS edt, vc, ch, ar, is_new,
           count(*) FILTER (is_unique_visit) AS uv_ct, count(*) AS pv_ct, count(*) FILTER (is_entry) AS sv_ct,
           count(*) FILTER (is_bounce) AS uj_ct, CAST(coalesce(sum(during_time), 0) AS BIGINT) AS dur_sum,
           min(ts) AS ts
    FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, local_time) AS opens FROM flagged_views)
    GROUP BY opens, vc, ch, ar, is_new
)
