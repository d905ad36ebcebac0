-- uses: records
WITH stored AS (
    SELECT common.mid, CAST(epoch_ms(arg_min(ts, seq) + 28800000) AS DATE) AS stored_day
    FROM dwd_page_log
    WHERE common.is_new = '1' AND ts IS NOT NULL
    GROUP BY common.mid
),
claims AS (
    SELECT *, coalesce(stored_day, arg_min(visit_day, seq) OVER (PARTITION BY mid)) AS first_day
    FROM records LEFT JOIN stored USING (mid)
    WHERE is_new = '1'
)
SELECT seq, mid, ts, first_day, stored_day IS NOT NULL AS from_history,
       CASE WHEN visit_day = first_day THEN '1' ELSE '0' END AS is_new
FROM claims
