SELECT run_id, seq, t_us, count(*) FILTER (kind = 'button' AND left_on) OVER run % 2 = 1 AS paused,
    coalesce(t_us - max(t_us) FILTER (kind = 'bump') OVER run < 1000000, false) AS recovering
FROM (SELECT DISTINCT * FROM readings)
WINDOW run AS (PARTITION BY run_id ORDER BY t_us, seq)
QUALIFY kind = 'ir'
