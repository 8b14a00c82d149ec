-- uses: on_time_readings AS readings, two_leg_control_trace
SELECT * FROM two_leg_control_trace
