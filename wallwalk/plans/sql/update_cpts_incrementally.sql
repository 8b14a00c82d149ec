-- uses: declared_cells, telemetry_features
WITH arrived AS (
    SELECT DISTINCT run_id, seq, bumps, doors, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month
    FROM telemetry
), months AS (
    SELECT DISTINCT month AS batch_month FROM arrived
), differenced AS (
    SELECT batch_month, ir_cat, wall_cat, CASE WHEN doors > lag(doors) OVER run THEN 'True' ELSE 'False' END AS flag,
        greatest(coalesce(bumps - lag(bumps) OVER run, 0), 0) AS rise,
        CASE WHEN rise > 2 THEN 'More than 2' ELSE rise::TEXT END AS bump
    FROM telemetry_features JOIN arrived USING (run_id, seq) JOIN months ON month <= batch_month
    WINDOW run AS (PARTITION BY batch_month, run_id ORDER BY t_us, seq)
), cells AS (
    SELECT batch_month, unnest(['prior', 'bumps', 'wall', 'door']) AS cpt,
        unnest(['', flag, ir_cat || '|' || flag, bump || '|' || wall_cat]) AS parents,
        unnest([flag, bump, wall_cat, flag]) AS seen
    FROM differenced
)
SELECT batch_month, cpt, parents, outcome, count(*) FILTER (seen = outcome) AS n, count(seen) AS total,
    CASE WHEN cpt IN ('bumps', 'wall') THEN (n + 1) / (total + 4) WHEN total > 0 THEN n / total
         WHEN cpt = 'door' THEN 0.1 END AS p
FROM months JOIN declared_cells ON true LEFT JOIN cells USING (batch_month, cpt, parents)
GROUP BY batch_month, cpt, parents, outcome
