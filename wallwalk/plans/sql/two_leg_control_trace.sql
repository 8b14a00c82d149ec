-- uses: control_ticks, leg_progress
WITH errors AS (
    SELECT *, (ir - 2000) / -150 AS distance_cm, distance_cm - 8.5 AS e FROM control_ticks
), steered AS (
    SELECT *, if(side = 'left', -1, 1) * least(5, greatest(-5,
        0.4 * e + 0.02 * sum(e * 0.1) OVER in_leg + 0.1 * (e - lag(e, 1, 0) OVER in_leg) / 0.1)) AS correction
    FROM errors WINDOW in_leg AS (PARTITION BY run_id, leg ORDER BY tick_no)
)
SELECT run_id, leg, tick_no, side, t_us, distance_cm, correction,
    least(15, greatest(1, 5 + correction)) AS left_speed, least(15, greatest(1, 5 - correction)) AS right_speed,
    (SELECT coalesce(max(doors), 0) FROM leg_progress p
     WHERE p.run_id = s.run_id AND p.leg = s.leg AND (p.t_us < s.t_us OR p.t_us = s.t_us AND p.seq < s.seq)) AS doors
FROM steered s
