-- uses: door_scores
WITH valid AS (
    SELECT * FROM door_marks WHERE start_us <= end_us
), labelled AS (
    SELECT jump, CASE WHEN b2 THEN 'quick' WHEN b1 THEN 'some' ELSE 'none' END AS bumps,
        EXISTS (SELECT 1 FROM valid m WHERE m.run_id = s.run_id AND t_us BETWEEN start_us AND end_us) AS beside
    FROM door_scores s WHERE run_id IN (SELECT run_id FROM valid)
), kinds(jump, bumps, score) AS (
    VALUES (false, 'none', 0.1), (false, 'some', 0.1), (false, 'quick', 0.1),
        (true, 'none', 0.6), (true, 'some', 0.85), (true, 'quick', 0.95)
)
SELECT jump, bumps, count(beside) AS total, count(*) FILTER (beside) AS n, (n + 1) / (total + 2) AS p,
    score::DOUBLE AS fixed_score
FROM kinds LEFT JOIN labelled USING (jump, bumps) GROUP BY jump, bumps, score
