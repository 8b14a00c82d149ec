SELECT DISTINCT run_id, line_no, trim(line, ' ' || chr(9) || chr(13)) AS line FROM console_lines
