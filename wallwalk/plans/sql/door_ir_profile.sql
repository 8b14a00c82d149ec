-- uses: collision_doors, channel_values
WITH near AS (
    SELECT channel, floor((v.t_us - d.t_us) / 500000)::BIGINT AS slot, ir
    FROM collision_doors d JOIN channel_values v USING (run_id)
    WHERE new_door AND v.t_us >= d.t_us - 5000000 AND v.t_us < d.t_us + 5000000
)
SELECT channel, slot::INT AS slot, count(ir) AS n, avg(ir) AS mean_ir, max(ir) AS max_ir
FROM (SELECT unnest(['left', 'front', 'right']) AS channel, slot FROM range(-10, 10) slots(slot))
LEFT JOIN near USING (channel, slot) GROUP BY ALL
