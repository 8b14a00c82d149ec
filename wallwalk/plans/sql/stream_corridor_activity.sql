-- uses: on_time_readings
WITH in_periods AS (
    SELECT *, to_timestamp((epoch_us(ts) // 300000000 - unnest([0, 1])) * 300) AS period_start
    FROM (SELECT DISTINCT * FROM on_time_readings) LEFT JOIN runs USING (run_id)
)
SELECT corridor_id, period_start, count(*) AS records, count(*) FILTER (kind = 'bump') AS collisions,
    avg(sensors[-1]) FILTER (kind = 'ir' AND sensors[-1] >= 0) AS mean_right_ir
FROM in_periods GROUP BY ALL
