-- uses: telemetry_features
SELECT {surface: nullif(lower(trim(surface, ' ')), ''), speed: speed} AS grp, run_id, seq
FROM telemetry_features LEFT JOIN runs USING (run_id)
