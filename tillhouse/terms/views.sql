views AS (
    SELECT seq, common.mid, common.vc, common.ch, common.ar, common.is_new, common.uid,
           page.page_id, page.last_page_id, page.during_time, page.item, displays, ts,
           coalesce(page.last_page_id, '') = '' AS is_entry,
           epoch_ms(ts + 28800000) AS local_time,
           CAST(local_time AS DATE) AS visit_day
    FROM dwd_page_log
    WHERE common.mid IS NOT NULL AND page IS NOT NULL AND ts IS NOT NULL
)
