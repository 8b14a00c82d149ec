-- uses: telemetry_features
SELECT DISTINCT date_trunc('week', make_timestamp(epoch_us(ts)))::DATE AS grp, run_id, seq
FROM telemetry_features JOIN telemetry USING (run_id, seq)
