-- uses: door_scores
WITH RECURSIVE doors(run_id, door_no, door) AS (
    SELECT run_id, 1::BIGINT, min({t_us: t_us, seq: seq, score: score}) FROM door_scores WHERE jump GROUP BY run_id
    UNION ALL
    SELECT run_id, door_no + 1, min({t_us: t_us, seq: seq, score: score})
    FROM doors JOIN door_scores USING (run_id) WHERE jump AND t_us > door.t_us + 5000000 GROUP BY run_id, door_no
)
SELECT run_id, door_no, door.seq, door.t_us, door.score FROM doors
