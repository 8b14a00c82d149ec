WITH steps AS (
    SELECT *, sqrt((x - lag(x) OVER run) ** 2 + (y - lag(y) OVER run) ** 2) AS step,
        abs(heading - lag(heading) OVER run) % 360 AS turn,
        sqrt((x - first(x) OVER run) ** 2 + (y - first(y) OVER run) ** 2) AS from_start
    FROM (SELECT DISTINCT * FROM telemetry)
    WHERE isfinite(x) AND isfinite(y) AND isfinite(heading) AND NOT (x = 0 AND y = 0 AND heading = 0)
    WINDOW run AS (PARTITION BY run_id ORDER BY t_us, seq)
)
SELECT run_id, count(*) AS poses, coalesce(sum(step), 0) AS path_mm,
    arg_max(from_start, (t_us, seq)) AS displacement_mm,
    coalesce(sum(least(turn, 360 - turn)), 0) AS turned_degrees,
    path_mm / nullif((max(t_us) - min(t_us)) / 1e6, 0) AS speed_mm_s
FROM steps GROUP BY run_id
