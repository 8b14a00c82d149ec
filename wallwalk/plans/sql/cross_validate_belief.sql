-- uses: telemetry_features, rows_outside_fold AS row_groups, grouped_models
WITH models AS (
    SELECT grp AS fold, map(list(cpt || '/' || parents || '/' || outcome), list(p)) AS model
    FROM grouped_models GROUP BY ALL
), weighed AS (
    SELECT fold, door, model['prior//True'] AS prior, model['door/' || bump_cat || '|' || wall_cat || '/True'] AS rate,
        prior * model['bumps/True/' || bump_cat] * model['wall/' || ir_cat || '|True/' || wall_cat] AS yes,
        (1 - prior) * model['bumps/False/' || bump_cat] * model['wall/' || ir_cat || '|False/' || wall_cat] AS nay
    FROM telemetry_features JOIN models ON fold = (run_id % 5 + 5) % 5
), predicted AS (
    SELECT fold, door, unnest(['prior', 'door_table', 'network']) AS method,
        unnest([prior, rate, yes / (yes + nay)]) AS p
    FROM weighed
)
SELECT fold, method, count(*) AS n_rows, avg((p - door::INT) ** 2) AS brier,
    avg(-ln(greatest(CASE WHEN door THEN p ELSE 1 - p END, 1e-6))) AS log_loss
FROM predicted GROUP BY ALL
