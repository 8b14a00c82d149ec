-- uses: trimmed_console_lines
WITH matched AS (
    SELECT run_id, line_no, regexp_extract(
        line,
        '^State: ([A-Za-z ]+), Side: (Right|Left), Distance: (-?\d{1,12}\.\d\d)cm, '
            || 'Correction: (-?\d{1,12}\.\d\d), Possible Doors Detected: (\d{1,12})$',
        ['state', 'side', 'distance', 'correction', 'doors']) AS m
    FROM trimmed_console_lines
)
SELECT run_id, line_no, m.state, lower(m.side) AS side, m.distance::DOUBLE + 0 AS distance_cm,
    m.correction::DOUBLE + 0 AS correction, m.doors::BIGINT AS doors
FROM matched WHERE m.state <> ''
