-- The lines after the header of every file, with their first or named eight fields typed.
-- uses: log_lines, log_layouts, validate_log_files
WITH picked AS (
    SELECT *, list_transform(
        CASE WHEN verdict = 'by_name' THEN places ELSE [1, 2, 3, 4, 5, 6, 7, 8] END,
        lambda place: CASE WHEN regexp_full_match(trim(fields[place], ' '), '-?[0-9]{1,12}(\.[0-9]+)?')
                           THEN trim(fields[place], ' ') END) AS v
    FROM log_lines JOIN log_layouts USING (file_id) JOIN validate_log_files USING (file_id)
    WHERE position > 0
)
SELECT file_id, run_id, position AS seq,
    (split_part(v[1], '.', 1) || rpad(split_part(v[1], '.', 2), 6, '0'))::BIGINT * (length(v[1]) > 0)::INT AS t_us,
    string_split(v[2], '.')[1]::BIGINT AS bumps, string_split(v[3], '.')[1]::BIGINT AS doors,
    v[4]::DOUBLE AS distance, v[5]::DOUBLE AS ir, v[6]::DOUBLE AS x, v[7]::DOUBLE AS y, v[8]::DOUBLE AS heading,
    verdict, header, fields
FROM picked
