-- uses: doors_of_both_detectors
WITH valid AS (
    SELECT * FROM door_marks WHERE start_us <= end_us AND run_id IN (SELECT run_id FROM readings)
), met AS (
    SELECT detector, d.run_id, t_us, mark_id FROM doors_of_both_detectors d
    LEFT JOIN valid m ON m.run_id = d.run_id AND t_us BETWEEN start_us - 1000000 AND end_us + 1000000
    WHERE d.run_id IN (SELECT run_id FROM valid)
), counted AS (
    SELECT detector, count(DISTINCT (run_id, t_us)) FILTER (run_id IS NOT NULL) AS detections,
        count(DISTINCT (run_id, t_us)) FILTER (mark_id IS NOT NULL) AS hits,
        (SELECT count(*) FROM valid) AS marks, count(DISTINCT mark_id) AS marks_found
    FROM (VALUES ('ir'), ('collision')) detectors(detector) LEFT JOIN met USING (detector) GROUP BY detector
)
SELECT *, hits / nullif(detections, 0) AS hit_share, marks_found / nullif(marks, 0) AS found_share FROM counted
