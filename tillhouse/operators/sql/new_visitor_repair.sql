-- uses: repaired_records
SELECT seq, sent.mid, sent.visit_day, sent.is_new AS claimed, repaired.is_new
FROM records sent JOIN repaired_records repaired USING (seq)
