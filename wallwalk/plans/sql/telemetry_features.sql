SELECT run_id, seq, t_us, coalesce(doors > lag(doors) OVER run, false) AS door,
    greatest(coalesce(bumps - lag(bumps) OVER run, 0), 0) AS bump_inc,
    CASE WHEN bump_inc > 2 THEN 'More than 2' ELSE bump_inc::TEXT END AS bump_cat,
    CASE WHEN ir < 500 THEN 'Low' WHEN ir <= 1500 THEN 'Medium' ELSE 'High' END AS ir_cat,
    CASE WHEN distance < 500 THEN 'Very Close (0-500)' WHEN distance <= 1500 THEN 'Close (500-1500)'
         WHEN distance <= 3000 THEN 'Moderate (1500-3000)' ELSE 'Far (>3000)' END AS wall_cat
FROM (SELECT DISTINCT * FROM telemetry)
WHERE ir >= 0 AND NOT isnan(ir) AND NOT isnan(distance) AND bumps IS NOT NULL AND doors IS NOT NULL
WINDOW run AS (PARTITION BY run_id ORDER BY t_us, seq)
