-- uses: telemetry_features
SELECT robot_id AS grp, run_id, seq FROM telemetry_features JOIN runs USING (run_id) WHERE robot_id IS NOT NULL
