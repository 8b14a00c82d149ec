-- uses: two_leg_control_trace, control_ticks, fit_ir_calibration
WITH replayed AS (
    SELECT t.*, robot_id, f.cal_b IS NOT NULL AS recalibrated, coalesce(f.cal_a, 2000) AS a,
        coalesce(f.cal_b, -150) AS b, (ir - a) / b AS cm, cm - 8.5 AS e
    FROM two_leg_control_trace t JOIN control_ticks USING (run_id, leg, tick_no) LEFT JOIN runs USING (run_id)
    LEFT JOIN (SELECT * FROM fit_ir_calibration WHERE fitted AND abs(cal_b) > 0.0001) f USING (robot_id)
), steered AS (
    SELECT *, abs(correction - if(side = 'left', -1, 1) * least(5, greatest(-5,
        0.4 * e + 0.02 * sum(e * 0.1) OVER in_leg + 0.1 * (e - lag(e, 1, 0) OVER in_leg) / 0.1))) AS change
    FROM replayed WINDOW in_leg AS (PARTITION BY run_id, leg ORDER BY tick_no)
)
SELECT run_id, leg, side, robot_id, recalibrated, a AS cal_a, b AS cal_b, count(*) AS ticks,
    avg(cm) AS mean_distance_cm, avg(cm) - avg(distance_cm) AS distance_shift_cm,
    avg(change) AS mean_correction_change, max(change) AS max_correction_change
FROM steered GROUP BY ALL
