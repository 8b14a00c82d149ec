-- uses: telemetry_features AS classified, beliefs
SELECT run_id, count(*) AS n_rows, avg(surprise) AS mean_surprise, max(surprise) AS max_surprise
FROM (SELECT run_id, -ln(CASE WHEN door THEN with_door ELSE without_door END) AS surprise FROM beliefs)
GROUP BY ALL
