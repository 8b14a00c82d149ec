SELECT run_id, arg_max(seq, (t_us, seq)) AS last_seq, max(t_us) AS last_t_us, arg_max(ts, (t_us, seq)) AS last_ts,
    arg_max(bumps, (t_us, seq)) AS bumps, arg_max(doors, (t_us, seq)) AS doors,
    arg_max(distance, (t_us, seq)) FILTER (NOT isnan(distance)) AS distance
FROM telemetry GROUP BY ALL
