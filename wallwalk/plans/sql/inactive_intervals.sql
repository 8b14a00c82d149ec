-- uses: collisions
WITH presses AS (
    SELECT run_id, t_us, row_number() OVER run AS press, lead(t_us) OVER run AS next_us
    FROM (SELECT DISTINCT run_id, seq, t_us FROM readings WHERE kind = 'button' AND left_on)
    WINDOW run AS (PARTITION BY run_id ORDER BY t_us, seq)
), intervals AS (
    SELECT run_id, t_us AS since, coalesce(next_us, last_us) AS till, true AS is_pause
    FROM presses JOIN (SELECT run_id, max(t_us) AS last_us FROM readings GROUP BY ALL) USING (run_id)
    WHERE press % 2 = 1 AND since < till
    UNION ALL
    SELECT run_id, t_us, t_us + 1000000, false FROM collisions
), starts AS (
    SELECT DISTINCT run_id, since AS start_us FROM intervals i
    WHERE NOT EXISTS (SELECT 1 FROM intervals o WHERE o.run_id = i.run_id AND o.since < i.since AND o.till >= i.since)
)
SELECT i.run_id, start_us, max(till) AS end_us, count(*) FILTER (is_pause) AS pauses,
    count(*) FILTER (NOT is_pause) AS collisions
FROM intervals i ASOF JOIN starts s ON i.run_id = s.run_id AND since >= start_us GROUP BY ALL
