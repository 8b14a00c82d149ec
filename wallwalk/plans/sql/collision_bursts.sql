-- uses: collisions
WITH flagged AS (
    SELECT *, coalesce(t_us - lag(t_us) OVER (PARTITION BY run_id ORDER BY t_us, seq) >= 8000000, true) AS starts
    FROM collisions
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY run_id ORDER BY t_us, seq) AS burst FROM flagged
)
SELECT run_id, min(t_us) AS first_us, max(t_us) AS last_us, count(*) AS collisions, last_us + 8000000 AS closes_us
FROM numbered GROUP BY run_id, burst
