WITH carried AS (
    SELECT run_id, seq,
        (last_value(sensors[-1] IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY t_us, seq))::DOUBLE AS distance,
        coalesce(0.8 * (50 - distance), 0) AS wanted
    FROM (SELECT DISTINCT * FROM readings WHERE kind = 'ir')
)
SELECT run_id, seq, distance, least(50, greatest(-50, wanted)) AS correction,
    least(200, greatest(0, 100 + correction)) AS left_speed, least(200, greatest(0, 100 - correction)) AS right_speed,
    abs(wanted) > 50 AS saturated
FROM carried
