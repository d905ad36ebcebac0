-- uses: repaired_records record_displays
SELECT CASE WHEN is_start THEN 'dwd_start_log' ELSE 'dwd_page_log' END AS topic, seq, 0 AS display_no,
       mid, ts, is_new, page_id, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS INTEGER) AS pos
FROM repaired_records
UNION ALL
SELECT 'dwd_show_log', seq, display_no, NULL, NULL, NULL, page_id, item, pos FROM record_displays
