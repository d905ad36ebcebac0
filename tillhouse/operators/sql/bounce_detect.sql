-- uses: views flagged_views
SELECT seq, mid, ts, page_id, vc, ch, ar, is_new FROM flagged_views WHERE is_bounce
