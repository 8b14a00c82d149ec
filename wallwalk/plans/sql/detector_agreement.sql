-- uses: doors_of_both_detectors
WITH doors AS (
    SELECT *, EXISTS (
        SELECT 1 FROM doors_of_both_detectors o
        WHERE o.run_id = d.run_id AND o.detector <> d.detector AND abs(o.t_us - d.t_us) <= 5000000) AS confirmed
    FROM doors_of_both_detectors d
)
SELECT run_id, count(*) FILTER (detector = 'ir') AS ir_doors, count(*) FILTER (detector <> 'ir') AS collision_doors,
    count(*) FILTER (detector = 'ir' AND confirmed) AS ir_confirmed,
    count(*) FILTER (detector <> 'ir' AND confirmed) AS collision_confirmed, avg(confirmed::INT) AS agreement
FROM (SELECT DISTINCT run_id FROM readings) LEFT JOIN doors USING (run_id) GROUP BY ALL
