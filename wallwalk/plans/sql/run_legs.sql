-- uses: leg_progress
WITH counted AS (
    SELECT run_id, leg, coalesce(max(doors), 0) AS n_doors, count(t_us) AS collisions,
        CASE WHEN n_doors = 3 AND last_us >= max(t_us) + 8000000 THEN max(t_us) + 8000000 END AS end_us
    FROM (SELECT run_id, max(t_us) AS last_us, unnest([1, 2]) AS leg FROM readings GROUP BY run_id)
    LEFT JOIN leg_progress USING (run_id, leg) GROUP BY run_id, leg, last_us
)
SELECT run_id, leg, ['right', 'left'][leg] AS side,
    lag(end_us, 1, 0) OVER (PARTITION BY run_id ORDER BY leg) AS start_us, end_us, n_doors AS doors, collisions,
    CASE WHEN end_us IS NOT NULL THEN 'completed' WHEN n_doors > 3 THEN 'overrun' ELSE 'open' END AS status
FROM counted QUALIFY start_us IS NOT NULL
