-- uses: belief_map_export
SELECT corridor_id, floor(x / 250)::BIGINT AS cell_x, floor(y / 250)::BIGINT AS cell_y, count(*) AS n_rows,
    count(DISTINCT run_id) AS n_runs, avg(belief) AS mean_belief, max(belief) AS max_belief
FROM belief_map_export JOIN (SELECT DISTINCT * FROM telemetry) USING (run_id, seq) JOIN runs USING (run_id)
WHERE belief IS NOT NULL AND corridor_id IS NOT NULL AND isfinite(x) AND isfinite(y)
    AND (x = 0 AND y = 0 AND heading = 0) IS NOT TRUE
GROUP BY ALL
