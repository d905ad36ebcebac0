-- uses: views
WITH members AS (
    SELECT DISTINCT ON (mid) mid, visit_day AS cohort_day, ch FROM views WHERE is_new = '1' ORDER BY mid, seq
),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_day, ch) AS cohort_size FROM members)
SELECT cohort_day, cohorts.ch, CAST(visit_day - cohort_day AS INTEGER) AS day_offset, cohort_size,
       count(DISTINCT mid) AS active_ct, active_ct / cohort_size AS retention
FROM cohorts JOIN views USING (mid)
WHERE visit_day >= cohort_day
GROUP BY cohort_day, cohorts.ch, day_offset, cohort_size
