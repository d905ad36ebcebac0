-- uses: views
SELECT visit_day, CAST(row_number() OVER (PARTITION BY visit_day ORDER BY count(*) DESC, term) AS INTEGER) AS place,
       term, count(*) AS search_ct, count(DISTINCT mid) AS device_ct
FROM (
    SELECT visit_day, mid, unnest(list_distinct(regexp_extract_all(lower(item), '[^ \t\r\n]+'))) AS term
    FROM views
    WHERE page_id = 'search'
)
GROUP BY visit_day, term
QUALIFY place <= 20
