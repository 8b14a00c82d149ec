-- uses: trimmed_console_lines, recover_console_telemetry
WITH events AS (
    SELECT run_id, line_no, regexp_extract(line, '-?\d[\d.]*') AS number, CASE
        WHEN regexp_full_match(line, 'ahead: -?\d{1,12}\.\d\d') THEN 'front'
        WHEN regexp_full_match(line, 'right bumper hit, \d{1,12} so far') THEN 'bump'
        WHEN regexp_full_match(line, 'doorway \d{1,12} noted') THEN 'door'
        WHEN regexp_full_match(line, 'that may be doorway \d{1,12}') THEN 'possible_door' END AS event
    FROM trimmed_console_lines
)
SELECT e.run_id, e.line_no, event, if(event = 'front', NULL, number)::BIGINT AS counter,
    if(event = 'front', number, NULL)::DOUBLE + 0 AS front, earlier.t_us AS prev_t_us, later.t_us AS next_t_us
FROM events e
ASOF LEFT JOIN recover_console_telemetry earlier ON e.run_id = earlier.run_id AND e.line_no > earlier.line_no
ASOF LEFT JOIN recover_console_telemetry later ON e.run_id = later.run_id AND e.line_no < later.line_no
WHERE event IS NOT NULL
