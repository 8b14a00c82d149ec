-- uses: typed_log_lines
SELECT * EXCLUDE (verdict, header, fields) FROM typed_log_lines WHERE verdict IN ('by_name', 'by_position')
