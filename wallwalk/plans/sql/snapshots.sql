-- The state of each run in records, which the using statement supplies, at every half second.
-- uses: detect_doors
WITH ticks AS (
    SELECT run_id, unnest(generate_series(0, max(t_us), 500000)) AS t_us FROM records GROUP BY run_id
), states AS (
    SELECT run_id, t_us, count(*) FILTER (kind = 'bump' AND right_on) OVER so_far AS bumps,
        last_value(if(kind = 'ir', sensors[-1], NULL) IGNORE NULLS) OVER so_far::DOUBLE AS ir,
        last_value(if(kind = 'pose', [pose.x, pose.y, pose.heading], NULL) IGNORE NULLS) OVER so_far AS p
    FROM records WINDOW so_far AS (PARTITION BY run_id ORDER BY t_us, seq)
    QUALIFY seq = max(seq) OVER (PARTITION BY run_id, t_us)
)
SELECT run_id, t_us, coalesce(bumps, 0) AS bumps, coalesce(door_no, 0) AS doors, ir AS distance, ir,
    if(whole, p[1], 0) AS x, if(whole, p[2], 0) AS y, if(whole, p[3], 0) AS heading
FROM ticks
ASOF LEFT JOIN (SELECT *, NOT (isnan(p[1]) OR isnan(p[2]) OR isnan(p[3])) AS whole FROM states) USING (run_id, t_us)
ASOF LEFT JOIN detect_doors USING (run_id, t_us)
