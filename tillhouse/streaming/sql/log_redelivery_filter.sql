-- uses: records
-- The query may give the seq of any copy; this picks the first.
SELECT payload, mid, ts, min(seq) AS seq FROM records GROUP BY ALL
