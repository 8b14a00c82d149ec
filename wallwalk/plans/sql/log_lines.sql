-- The non-empty lines of each uploaded file; position 0 is the header.
WITH files AS (
    SELECT file_id, list_filter(
        list_transform(
            string_split(CASE WHEN starts_with(content, chr(65279)) THEN content[2:] ELSE content END, chr(10)),
            lambda line: CASE WHEN ends_with(line, chr(13)) THEN line[:-2] ELSE line END),
        lambda line: line <> '') AS lines
    FROM log_files
)
SELECT file_id, generate_subscripts(lines, 1) - 1 AS position, string_split(unnest(lines), ',') AS fields
FROM files
