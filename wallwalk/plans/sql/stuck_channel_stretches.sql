WITH elements AS (
    SELECT run_id, seq, t_us, generate_subscripts(sensors, 1) - 1 AS channel_no, unnest(sensors) AS ir
    FROM (SELECT DISTINCT * FROM readings WHERE kind = 'ir')
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, channel_no ORDER BY t_us, seq)
        - row_number() OVER (PARTITION BY run_id, channel_no, ir ORDER BY t_us, seq) AS island
    FROM elements WHERE ir IS NOT NULL
)
SELECT run_id, channel_no::INT AS channel_no, arg_min(seq, (t_us, seq)) AS first_seq, min(t_us) AS first_us,
    max(t_us) AS last_us, ir, count(*) AS n
FROM islands GROUP BY run_id, channel_no, ir, island HAVING n >= 20
