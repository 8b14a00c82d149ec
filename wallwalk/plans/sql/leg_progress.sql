-- The leg and its counts after each collision. Step 0 is the start; leg 3 is what follows the mission.
-- uses: collisions
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY t_us, seq) AS step FROM collisions
), walk(run_id, step, seq, t_us, leg, doors, door_us) AS (
    SELECT DISTINCT run_id, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, 1, 0::BIGINT, NULL::BIGINT FROM readings
    UNION ALL
    SELECT run_id, step, seq, t_us, leg + ended::INT, if(ended, 1, doors + counts::INT), if(counts, t_us, door_us)
    FROM (
        SELECT c.*, leg, doors, door_us, doors = 3 AND c.t_us >= w.t_us + 8000000 AS ended,
            ended OR doors = 0 OR c.t_us > door_us + 20000000 AS counts
        FROM walk w JOIN numbered c ON c.run_id = w.run_id AND c.step = w.step + 1
    )
)
SELECT * FROM walk
