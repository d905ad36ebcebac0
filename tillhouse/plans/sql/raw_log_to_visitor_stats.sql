-- uses: raw_views window_stats
SELECT * FROM window_stats
