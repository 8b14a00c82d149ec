WITH poses AS (
    SELECT run_id, seq, t_us, NOT (isnan(pose.x) OR isnan(pose.y) OR isnan(pose.heading)) AS whole,
        if(whole, pose.x, 0) AS x, if(whole, pose.y, 0) AS y, if(whole, pose.heading, 0) AS heading
    FROM readings WHERE kind = 'pose' QUALIFY row_number() OVER (PARTITION BY run_id, t_us ORDER BY seq DESC) = 1
)
SELECT r.*, p.seq AS pose_seq, r.t_us - p.t_us AS age_us, x, y, heading
FROM (SELECT DISTINCT run_id, seq, t_us FROM readings WHERE kind = 'ir') r
ASOF LEFT JOIN poses p ON r.run_id = p.run_id AND r.t_us >= p.t_us
