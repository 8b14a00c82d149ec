-- uses: detect_doors, known_positions
SELECT run_id, door_no, t_us, x, y, sqrt((x - lag(x) OVER run) ** 2 + (y - lag(y) OVER run) ** 2) AS spacing_mm
FROM detect_doors ASOF LEFT JOIN known_positions USING (run_id, t_us)
WINDOW run AS (PARTITION BY run_id ORDER BY door_no)
