-- The current files' rows as telemetry whose order is that of the lines.
-- uses: merge_log_uploads
SELECT * REPLACE (seq AS t_us) FROM merge_log_uploads
