SELECT run_id, seq, (sensors[1] - a) / b AS left_cm, (sensors[3] - a) / b AS front_cm,
    (sensors[-1] - a) / b AS right_cm, own AS own_calibration
FROM (
    SELECT DISTINCT run_id, seq, sensors, coalesce(isfinite(cal_a) AND isfinite(cal_b) AND cal_b <> 0, false) AS own,
        if(own, cal_a, 2000) AS a, if(own, cal_b, -150) AS b
    FROM readings LEFT JOIN runs USING (run_id) LEFT JOIN robots USING (robot_id) WHERE kind = 'ir'
)
