SELECT run_id, count(*) AS rows_in, count(*) FILTER (NOT valid) AS invalid_ir,
    count(*) FILTER (valid AND NOT complete) AS incomplete, count(*) FILTER (valid AND complete) AS kept
FROM (
    SELECT DISTINCT run_id, seq, coalesce(ir >= 0 AND NOT isnan(ir), false) AS valid,
        coalesce(bumps IS NOT NULL AND doors IS NOT NULL AND NOT isnan(distance), false) AS complete
    FROM telemetry
)
GROUP BY ALL
