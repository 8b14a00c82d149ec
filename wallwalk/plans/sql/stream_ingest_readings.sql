SELECT make_timestamp(epoch_us(ts))::DATE AS event_date, kind,
    CASE WHEN kind NOT IN ('ir', 'pose', 'bump', 'button') THEN 'unknown_kind'
         WHEN kind = 'ir' AND coalesce(len(sensors), 0) = 0 THEN 'no_sensors'
         WHEN kind = 'pose' AND (isnan(pose.x) OR isnan(pose.y) OR isnan(pose.heading)) IS NOT FALSE THEN 'no_pose'
         ELSE 'stored' END AS verdict,
    count(DISTINCT (run_id, seq)) AS records, count(DISTINCT run_id) AS n_runs
FROM readings GROUP BY ALL
