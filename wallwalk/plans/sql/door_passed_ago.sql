WITH steps AS (
    SELECT run_id, seq, t_us, doors > lag(doors) OVER run AS is_door,
        coalesce(round(sqrt((x - lag(x) OVER run) ** 2 + (y - lag(y) OVER run) ** 2) * 1000), 0)::HUGEINT AS step
    FROM (SELECT DISTINCT * FROM telemetry)
    WHERE doors IS NOT NULL AND isfinite(x) AND isfinite(y) AND (x = 0 AND y = 0 AND heading = 0) IS NOT TRUE
    WINDOW run AS (PARTITION BY run_id ORDER BY t_us, seq)
), walked AS (
    SELECT *, sum(step) OVER (PARTITION BY run_id ORDER BY t_us, seq) AS path FROM steps
)
SELECT d.run_id, d.seq AS door_seq, d.t_us AS door_t_us, r.seq, r.t_us, (r.path - d.path) / 1000 AS travelled_mm
FROM walked d JOIN walked r ON r.run_id = d.run_id AND r.path - d.path >= 100000 WHERE d.is_door
QUALIFY row_number() OVER (PARTITION BY d.run_id, d.seq ORDER BY r.t_us, r.seq) = 1
