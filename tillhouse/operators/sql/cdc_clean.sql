-- uses: changes
SELECT seq, source_table, change_type, operate_type, CAST(cardinality(cells) AS INTEGER) AS key_ct FROM changes
