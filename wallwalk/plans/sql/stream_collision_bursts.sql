-- uses: on_time_readings AS readings, collision_bursts
SELECT * FROM collision_bursts
