-- uses: telemetry_features
SELECT corridor_id, count(DISTINCT run_id) AS n_runs, count(*) AS total, count(*) FILTER (door) AS door_rows,
    door_rows / total AS prior
FROM telemetry_features LEFT JOIN runs USING (run_id) GROUP BY corridor_id
