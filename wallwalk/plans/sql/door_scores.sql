-- uses: door_evidence
SELECT run_id, seq, t_us, ir, coalesce(rise > 20, false) AS jump, b1, b2,
    CASE WHEN NOT jump THEN 0.1 WHEN b2 THEN 0.95 WHEN b1 THEN 0.85 ELSE 0.6 END::DOUBLE AS score
FROM door_evidence
