-- Each right IR value with its rise and the right bumps before it.
WITH events AS (
    SELECT DISTINCT run_id, seq, t_us, CASE WHEN kind = 'ir' THEN sensors[-1] END AS ir,
        CASE WHEN kind = 'bump' AND right_on THEN t_us END AS bump_us
    FROM readings
)
SELECT run_id, seq, t_us, ir, ir - lag(ir IGNORE NULLS) OVER run AS rise,
    lag(bump_us IGNORE NULLS) OVER run IS NOT NULL AS b1,
    coalesce(lag(bump_us IGNORE NULLS) OVER run - lag(bump_us, 2 IGNORE NULLS) OVER run < 2000000, false) AS b2
FROM events
WINDOW run AS (PARTITION BY run_id ORDER BY t_us, seq)
QUALIFY ir IS NOT NULL
