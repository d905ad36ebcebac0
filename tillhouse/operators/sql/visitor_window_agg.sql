-- uses: views window_stats
SELECT * FROM window_stats
