-- uses: door_positions
WITH RECURSIVE placed AS (
    SELECT corridor_id, run_id, x, y, floor(x / 200)::BIGINT AS cx, floor(y / 200)::BIGINT AS cy,
        count(*) OVER (PARTITION BY corridor_id) AS in_corridor
    FROM door_positions JOIN runs USING (run_id) WHERE x IS NOT NULL AND corridor_id IS NOT NULL
), dense AS (
    SELECT corridor_id, cx, cy FROM placed
    GROUP BY corridor_id, cx, cy, in_corridor HAVING count(*) >= 2 AND count(*) * 100 >= in_corridor
), reached(corridor_id, cx, cy, origin) AS (
    SELECT *, [cx, cy] FROM dense
    UNION
    SELECT d.*, origin FROM reached r
    JOIN dense d ON d.corridor_id = r.corridor_id AND abs(d.cx - r.cx) <= 1 AND abs(d.cy - r.cy) <= 1
)
SELECT corridor_id, site[1] AS cell_x, site[2] AS cell_y, count(DISTINCT (cx, cy)) AS cells, count(*) AS detections,
    count(DISTINCT run_id) AS n_runs, avg(x) AS x, avg(y) AS y
FROM placed JOIN (SELECT corridor_id, cx, cy, min(origin) AS site FROM reached GROUP BY ALL) USING (corridor_id, cx, cy)
GROUP BY ALL
