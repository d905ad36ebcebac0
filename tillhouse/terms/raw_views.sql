-- uses: repaired_records
views AS (
    SELECT *, coalesce(last_page_id, '') = '' AS is_entry FROM repaired_records WHERE has_page AND NOT is_start
)
