-- uses: on_time_telemetry AS telemetry, door_passed_ago
SELECT * FROM door_passed_ago
