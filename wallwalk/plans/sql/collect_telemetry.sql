-- uses: detect_doors
WITH records AS (
    SELECT DISTINCT * FROM readings WHERE t_us < 60000000
), ticks AS (
    SELECT run_id, unnest(generate_series(0, max(t_us), 500000)) AS tick FROM records GROUP BY run_id
), seen AS (
    SELECT t.run_id, tick, count(*) FILTER (kind = 'bump' AND right_on) AS bumps,
        (arg_max(sensors[-1], (t_us, seq)) FILTER (kind = 'ir'))::DOUBLE AS ir,
        arg_max([pose.x, pose.y, pose.heading], (t_us, seq)) FILTER (kind = 'pose') AS p
    FROM ticks t LEFT JOIN records r ON r.run_id = t.run_id AND t_us <= tick GROUP BY ALL
)
SELECT run_id, tick AS t_us, bumps,
    (SELECT count(*) FROM detect_doors d WHERE d.run_id = s.run_id AND d.t_us <= tick) AS doors, ir AS distance, ir,
    if(whole, p[1], 0) AS x, if(whole, p[2], 0) AS y, if(whole, p[3], 0) AS heading
FROM (SELECT *, NOT (isnan(p[1]) OR isnan(p[2]) OR isnan(p[3])) AS whole FROM seen) s
