-- uses: merge_log_uploads, recover_console_telemetry, distinct_readings AS records, snapshots
WITH offered AS (
    SELECT 1 AS preference, row_number() OVER (PARTITION BY run_id ORDER BY t_us, seq) AS row_no, *
    FROM (SELECT DISTINCT * FROM telemetry)
    UNION ALL BY NAME SELECT 2 AS preference, seq AS row_no, * FROM merge_log_uploads
    UNION ALL BY NAME SELECT 3 AS preference, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS row_no, *
    FROM recover_console_telemetry
    UNION ALL BY NAME SELECT 4 AS preference, t_us // 500000 + 1 AS row_no, * FROM snapshots
)
SELECT run_id, row_no, ['telemetry', 'log_files', 'console_lines', 'readings'][preference] AS source,
    robot_id, corridor_id, t_us, bumps, doors, nullif(distance, 'NaN') AS distance, nullif(ir, 'NaN') AS ir,
    nullif(x, 'NaN') AS x, nullif(y, 'NaN') AS y, nullif(heading, 'NaN') AS heading
FROM offered LEFT JOIN runs USING (run_id)
QUALIFY preference = min(preference) OVER (PARTITION BY run_id)
