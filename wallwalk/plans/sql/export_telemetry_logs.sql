-- A value that lies exactly between two hundredths may be printed as either.
WITH printed AS (
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY t_us, seq) AS line_no, concat_ws(',',
        printf('%.2f', t_us / 1e6), coalesce(bumps::TEXT, ''), coalesce(doors::TEXT, ''),
        CASE WHEN isfinite(distance) THEN printf('%.2f', distance) ELSE 'N/A' END,
        CASE WHEN isfinite(ir) THEN printf('%.2f', ir) ELSE 'N/A' END,
        CASE WHEN isfinite(x) AND isfinite(y) AND isfinite(heading) THEN printf('%.2f,%.2f,%.2f', x, y, heading)
             ELSE '0.00,0.00,0.00' END) AS line
    FROM (SELECT DISTINCT * FROM telemetry)
)
SELECT run_id, line_no, replace(line, '-0.00', '0.00') AS line FROM printed
UNION
SELECT run_id, 0, 'Time,Number of Bumps,Number of Doors Detected,Distance to Wall,Right IR Reading,'
    || 'Odometer X (mm),Odometer Y (mm),Odometer Heading (degrees)'
FROM telemetry
