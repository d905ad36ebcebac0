-- uses: record_displays
SELECT * FROM record_displays
