-- uses: records
SELECT seq, ts, visit_day, mid, vc, ch, ar, uid, is_new, page_id, last_page_id, during_time, item, start_entry,
       is_start, display_ct
FROM records
