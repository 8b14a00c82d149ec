WITH ticks AS (
    SELECT run_id, unnest(generate_series(0, max(t_us), 500000)) AS t_us FROM telemetry GROUP BY run_id
), last_of_instant AS (
    SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY run_id, t_us ORDER BY seq DESC) = 1
)
SELECT t.run_id, t.t_us, seq AS source_seq, t.t_us - r.t_us AS age_us, bumps, doors,
    if(isnan(distance), NULL, distance) AS distance, if(isnan(ir), NULL, ir) AS ir
FROM ticks t ASOF LEFT JOIN last_of_instant r ON t.run_id = r.run_id AND t.t_us >= r.t_us
