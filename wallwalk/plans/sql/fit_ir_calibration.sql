WITH used AS (
    SELECT * FROM calibration_samples WHERE isfinite(true_cm) AND isfinite(ir) AND ir >= 0
), lines AS (
    SELECT robot_id, regr_intercept(ir, true_cm) AS a, regr_slope(ir, true_cm) AS b
    FROM used GROUP BY robot_id HAVING count(DISTINCT true_cm) > 1
)
SELECT robot_id, count(ir) AS n, b IS NOT NULL AS fitted, coalesce(a, 2000) AS cal_a, coalesce(b, -150) AS cal_b,
    sqrt(avg((ir - a - b * true_cm) ** 2)) AS rmse
FROM robots LEFT JOIN used USING (robot_id) LEFT JOIN lines USING (robot_id)
GROUP BY robot_id, a, b
