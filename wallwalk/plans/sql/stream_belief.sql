-- uses: model_lookup, on_time_telemetry AS telemetry, belief_map_export
SELECT * FROM belief_map_export
