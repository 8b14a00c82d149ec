-- uses: log_lines, log_layouts
SELECT file_id, run_id,
    CASE WHEN header IS NULL OR widest > len(header) THEN 'unreadable'
         WHEN list_count(places) = 8 THEN 'by_name'
         WHEN len(header) = 8 THEN 'by_position'
         ELSE 'rejected' END AS verdict,
    coalesce(len(header), 0)::INT AS n_columns, coalesce(n_records, 0) AS n_records
FROM log_files
LEFT JOIN log_layouts USING (file_id)
LEFT JOIN (SELECT file_id, max(len(fields)) AS widest, max(position) AS n_records FROM log_lines GROUP BY ALL)
    USING (file_id)
