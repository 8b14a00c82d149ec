-- uses: two_leg_control_trace
WITH signed AS (
    SELECT *, distance_cm - 8.5 AS e, nullif(sign(e), 0) AS direction FROM two_leg_control_trace
), compared AS (
    SELECT *, direction <> lag(direction IGNORE NULLS) OVER (PARTITION BY run_id, leg ORDER BY tick_no) AS crossed
    FROM signed
)
SELECT run_id, leg, side, count(*) AS ticks, avg(abs(e)) AS mean_abs_error, sqrt(avg(e * e)) AS rms_error,
    count(*) FILTER (abs(correction) >= 4.999999) AS saturated_ticks, count(*) FILTER (crossed) AS crossings
FROM compared GROUP BY ALL
