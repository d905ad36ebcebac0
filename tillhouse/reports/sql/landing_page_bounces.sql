-- uses: views flagged_views
SELECT page_id, ch, count(*) AS entry_ct, count(*) FILTER (is_bounce) AS bounce_ct,
       count(*) FILTER (gap_ms IS NULL OR gap_ms >= 1800000) AS bounce_30m_ct, bounce_ct / entry_ct AS bounce_rate
FROM flagged_views
WHERE is_entry
GROUP BY page_id, ch
