-- uses: typed_log_lines
SELECT * EXCLUDE (verdict, header, fields), nullif(trim(fields[9], ' '), '') AS surface,
    CASE WHEN regexp_full_match(trim(fields[10], ' '), '-?[0-9]{1,12}(\.[0-9]+)?')
         THEN string_split(trim(fields[10], ' '), '.')[1]::BIGINT END AS speed
FROM typed_log_lines
WHERE verdict <> 'unreadable' AND header = [
    'Time', 'Number of Bumps', 'Number of Doors Detected', 'Distance to Wall', 'Right IR Reading',
    'Odometer X (mm)', 'Odometer Y (mm)', 'Odometer Heading (degrees)', 'Surface', 'Speed']
