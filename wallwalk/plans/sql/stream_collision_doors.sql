-- uses: on_time_readings AS readings, collision_doors, known_positions
SELECT run_id, door_no, seq, t_us, x, y
FROM collision_doors ASOF LEFT JOIN known_positions USING (run_id, t_us) WHERE new_door
