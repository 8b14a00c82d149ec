WITH RECURSIVE fronts AS (
    SELECT run_id, {t_us: t_us, seq: seq, front: sensors[3]} AS reading
    FROM readings WHERE kind = 'ir' AND sensors[3] IS NOT NULL
), samples(run_id, sample_no, kept) AS (
    SELECT run_id, 1::BIGINT, min(reading) FROM fronts WHERE reading.t_us >= 5000000 GROUP BY run_id
    UNION ALL
    SELECT run_id, sample_no + 1, min(reading)
    FROM samples JOIN fronts USING (run_id) WHERE reading.t_us >= kept.t_us + 5000000 GROUP BY run_id, sample_no
)
SELECT run_id, sample_no, kept.seq, kept.t_us, kept.front FROM samples
