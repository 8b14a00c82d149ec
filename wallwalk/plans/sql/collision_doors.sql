-- uses: collisions
WITH RECURSIVE doors(run_id, door) AS (
    SELECT run_id, min({t_us: t_us, seq: seq}) FROM collisions GROUP BY run_id
    UNION ALL
    SELECT run_id, min({t_us: t_us, seq: seq})
    FROM doors JOIN collisions USING (run_id) WHERE t_us > door.t_us + 20000000 GROUP BY run_id
)
SELECT c.*, door IS NOT NULL AS new_door, count(door) OVER (PARTITION BY c.run_id ORDER BY t_us, seq) AS door_no
FROM collisions c LEFT JOIN doors d ON d.run_id = c.run_id AND door.seq = c.seq
