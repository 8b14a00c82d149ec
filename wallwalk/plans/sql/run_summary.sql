-- uses: doors_of_both_detectors
SELECT run_id, count(*) AS records, max(t_us) AS last_t_us, count(*) FILTER (kind = 'bump') AS collisions,
    count(*) FILTER (kind = 'bump' AND right_on) AS right_bumps,
    (SELECT count(*) FROM doors_of_both_detectors d WHERE d.run_id = r.run_id AND detector = 'ir') AS ir_doors,
    (SELECT count(*) FROM doors_of_both_detectors d WHERE d.run_id = r.run_id AND detector <> 'ir') AS collision_doors
FROM (SELECT DISTINCT * FROM readings) r GROUP BY run_id
