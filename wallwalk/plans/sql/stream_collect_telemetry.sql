-- uses: on_time_readings AS readings, collect_telemetry
SELECT * FROM collect_telemetry
