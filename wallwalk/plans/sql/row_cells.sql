-- Each cleaned row with its parents and outcome in each of the four tables.
-- uses: telemetry_features
SELECT run_id, seq, unnest(['prior', 'bumps', 'wall', 'door']) AS cpt,
    unnest(['', flag, ir_cat || '|' || flag, bump_cat || '|' || wall_cat]) AS parents,
    unnest([flag, bump_cat, wall_cat, flag]) AS seen
FROM (SELECT *, CASE WHEN door THEN 'True' ELSE 'False' END AS flag FROM telemetry_features)
