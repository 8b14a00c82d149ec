-- uses: on_time_readings AS readings, run_legs
SELECT * FROM run_legs
