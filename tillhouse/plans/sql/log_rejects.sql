-- uses: log_lines
SELECT seq, dt, reason, payload FROM log_lines WHERE reason IS NOT NULL
