-- uses: records
repaired_records AS (
    SELECT * REPLACE (CASE WHEN is_new = '1' AND visit_day <> first_day THEN '0' ELSE is_new END AS is_new)
    FROM (SELECT *, arg_min(visit_day, seq) FILTER (is_new = '1') OVER (PARTITION BY mid) AS first_day FROM records)
)
