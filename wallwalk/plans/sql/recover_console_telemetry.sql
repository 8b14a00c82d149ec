-- uses: trimmed_console_lines
SELECT run_id, line_no, replace(f[1], '.', '')::BIGINT * 10000 AS t_us, f[2]::BIGINT AS bumps, f[3]::BIGINT AS doors,
    nullif(f[4], 'N/A')::DOUBLE AS distance, nullif(f[5], 'N/A')::DOUBLE AS ir,
    f[6]::DOUBLE AS x, f[7]::DOUBLE AS y, f[8]::DOUBLE AS heading
FROM (SELECT *, string_split(line, ',') AS f FROM trimmed_console_lines)
WHERE regexp_full_match(
    line, '-?\d{1,12}\.\d\d(,\d{1,12}){2}(,(-?\d{1,12}\.\d\d|N/A)){2}(,-?\d{1,12}\.\d\d){3}')
