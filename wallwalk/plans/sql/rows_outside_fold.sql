-- uses: telemetry_features
SELECT * FROM (SELECT unnest([0, 1, 2, 3, 4]) AS grp, run_id, seq FROM telemetry_features)
WHERE grp <> (run_id % 5 + 5) % 5
