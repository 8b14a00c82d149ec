-- uses: telemetry_features
SELECT run_id, seq, CASE WHEN weight BETWEEN 0 AND 1 THEN e.edit_id END AS edit_id,
    CASE WHEN weight BETWEEN 0 AND 1 THEN weight ELSE 0.1 END AS p_door
FROM telemetry_features JOIN (SELECT DISTINCT run_id, seq, ts FROM telemetry) USING (run_id, seq)
LEFT JOIN runs USING (run_id)
LEFT JOIN (SELECT * FROM cpt_edits WHERE cpt = 'door' AND outcome = 'True') e
    ON e.robot_id = runs.robot_id AND parents = bump_cat || '|' || wall_cat AND edited_at <= ts
QUALIFY row_number() OVER (PARTITION BY run_id, seq ORDER BY edited_at DESC, e.edit_id DESC) = 1
