-- uses: raw_views window_stats record_displays updated_dimensions routed_facts wide_payments
SELECT table_name, count(*) AS row_ct
FROM (
    SELECT if(is_start, 'dwd_start_log', 'dwd_page_log') AS table_name FROM records
    UNION ALL SELECT 'dwd_show_log' FROM record_displays
    UNION ALL SELECT 'dwm_unique_visit' FROM flagged_views WHERE is_unique_visit
    UNION ALL SELECT 'dwm_user_jump_detail' FROM flagged_views WHERE is_bounce
    UNION ALL SELECT 'visitor_stats' FROM window_stats
    UNION ALL SELECT lower(sink_table) FROM routed WHERE sink_type = 'kafka' AND sink_table IS NOT NULL
    UNION ALL SELECT dim_table FROM dimension_writes GROUP BY dim_table, row_key
    UNION ALL SELECT 'dwm_order_wide' FROM wide_orders
    UNION ALL SELECT 'dwm_payment_wide' FROM wide_payments
)
GROUP BY table_name
