-- uses: views flagged_views
SELECT visit_day, CAST(grouping(vc, ch, ar, is_new) AS INTEGER) AS rolled, vc, ch, ar, is_new,
       count(*) AS pv_ct, count(DISTINCT mid) AS device_ct, count(*) FILTER (is_entry) AS sv_ct,
       count(*) FILTER (is_unique_visit) AS uv_ct, count(*) FILTER (is_bounce) AS uj_ct,
       CAST(coalesce(sum(during_time), 0) AS BIGINT) AS dur_sum, uj_ct / nullif(sv_ct, 0) AS bounce_rate
FROM flagged_views
GROUP BY visit_day, CUBE (vc, ch, ar, is_new)
