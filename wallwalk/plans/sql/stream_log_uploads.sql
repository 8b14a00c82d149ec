-- uses: validate_log_files
WITH ranked AS (
    SELECT v.*, verdict IN ('by_name', 'by_position') AS accepted,
        row_number() OVER (PARTITION BY v.run_id, accepted ORDER BY uploaded_at DESC, file_id DESC) AS age
    FROM validate_log_files v JOIN log_files USING (file_id)
)
SELECT file_id, run_id, verdict,
    CASE WHEN NOT accepted THEN 'refused' WHEN age = 1 THEN 'current' ELSE 'superseded' END AS state,
    CASE WHEN state = 'current' THEN n_records ELSE 0 END AS stored_rows
FROM ranked
