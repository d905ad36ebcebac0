-- uses: views flagged_views
SELECT mid, visit_day, seq, ts, vc, ch, ar, is_new, page_id FROM flagged_views WHERE is_unique_visit
