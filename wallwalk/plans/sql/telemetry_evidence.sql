-- The classes of every row, null where the row cannot tell.
SELECT run_id, seq, t_us,
    doors > coalesce(lag(doors IGNORE NULLS) OVER run, doors) AS door,
    bumps - coalesce(lag(bumps IGNORE NULLS) OVER run, bumps) AS rise,
    CASE WHEN rise > 2 THEN 'More than 2' WHEN rise < 0 THEN '0' ELSE rise::TEXT END AS bump_cat,
    CASE WHEN ir < 0 OR isnan(ir) THEN NULL WHEN ir < 500 THEN 'Low' WHEN ir <= 1500 THEN 'Medium'
         WHEN ir > 1500 THEN 'High' END AS ir_cat,
    CASE WHEN isnan(distance) THEN NULL WHEN distance < 500 THEN 'Very Close (0-500)'
         WHEN distance <= 1500 THEN 'Close (500-1500)' WHEN distance <= 3000 THEN 'Moderate (1500-3000)'
         WHEN distance > 3000 THEN 'Far (>3000)' END AS wall_cat
FROM (SELECT DISTINCT * FROM telemetry)
WINDOW run AS (PARTITION BY run_id ORDER BY t_us, seq)
