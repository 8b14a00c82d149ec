-- uses: trimmed_console_lines, recover_console_telemetry
WITH printed AS (
    SELECT run_id,
        arg_max(nullif(regexp_extract(line, '^Total doors detected: (\d{1,12})$', 1), ''), line_no)::BIGINT
            AS printed_doors,
        arg_max(nullif(regexp_extract(line, '^Final number of bumps detected: (\d{1,12})$', 1), ''), line_no)::BIGINT
            AS printed_bumps
    FROM trimmed_console_lines GROUP BY ALL
), logged AS (
    SELECT run_id, arg_max(doors, line_no) AS logged_doors, arg_max(bumps, line_no) AS logged_bumps
    FROM recover_console_telemetry GROUP BY ALL
)
SELECT *, CASE WHEN logged_doors IS NULL THEN 'no_records'
               WHEN printed_doors IS NULL OR printed_bumps IS NULL THEN 'no_totals'
               WHEN printed_doors = logged_doors AND printed_bumps = logged_bumps THEN 'match'
               ELSE 'mismatch' END AS verdict
FROM printed LEFT JOIN logged USING (run_id)
