-- The last position given at each instant.
SELECT run_id, t_us, pose.x, pose.y FROM readings WHERE kind = 'pose' AND isfinite(pose.x) AND isfinite(pose.y)
QUALIFY row_number() OVER (PARTITION BY run_id, t_us ORDER BY seq DESC) = 1
