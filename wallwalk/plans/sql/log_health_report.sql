WITH changes AS (
    SELECT run_id, t_us - lag(t_us) OVER run AS gap, bumps - lag(bumps IGNORE NULLS) OVER run AS new_bumps,
        doors - lag(doors IGNORE NULLS) OVER run AS new_doors
    FROM (SELECT DISTINCT * FROM telemetry) WINDOW run AS (PARTITION BY run_id ORDER BY t_us, seq)
)
SELECT run_id, median(gap::DOUBLE) AS median_gap_us, max(gap) AS max_gap_us,
    count(*) FILTER (new_bumps < 0) AS bump_resets, count(*) FILTER (new_doors < 0) AS door_resets,
    sum(greatest(new_bumps, 0))::BIGINT AS bumps_gained, sum(greatest(new_doors, 0))::BIGINT AS doors_gained
FROM changes GROUP BY ALL
