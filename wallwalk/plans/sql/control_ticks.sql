-- uses: run_legs, reading_activity
WITH used AS (
    SELECT run_id, leg, side, seq, t_us, if(side = 'right', sensors[-1], sensors[1]) AS reading
    FROM reading_activity JOIN (SELECT DISTINCT run_id, seq, sensors FROM readings) USING (run_id, seq)
    JOIN run_legs USING (run_id)
    WHERE t_us >= start_us AND (end_us IS NULL OR t_us < end_us) AND NOT paused AND NOT recovering
        AND reading IS NOT NULL
)
SELECT run_id, leg, row_number() OVER in_leg // 2 AS tick_no, side, seq, t_us,
    (reading + lag(reading) OVER in_leg) / 2 AS ir
FROM used
WINDOW in_leg AS (PARTITION BY run_id, leg ORDER BY t_us, seq)
QUALIFY row_number() OVER in_leg % 2 = 0
