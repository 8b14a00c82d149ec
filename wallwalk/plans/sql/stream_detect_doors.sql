-- uses: on_time_readings AS readings, detect_doors
SELECT * FROM detect_doors
