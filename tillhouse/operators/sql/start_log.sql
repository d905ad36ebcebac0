-- uses: records
SELECT seq, mid, strftime(local_time, '%Y-%m-%d %H:%M:%S') AS start_time, vc, ch, start_entry, loading_time
FROM records
WHERE is_start
