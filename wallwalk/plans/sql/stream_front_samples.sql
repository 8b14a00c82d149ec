-- uses: on_time_readings AS readings, front_samples
SELECT * FROM front_samples
