-- uses: ingest_log_files, stream_log_uploads
SELECT run_id, seq, * EXCLUDE (run_id, seq) FROM ingest_log_files
WHERE file_id IN (SELECT file_id FROM stream_log_uploads WHERE state = 'current')
