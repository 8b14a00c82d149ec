-- uses: merge_cpt_edits, learn_cpts, cpts_per_robot
SELECT robot_id, cpt, parents, outcome, weight, fleet.p AS fleet_p, coalesce(own.total, 0) AS robot_total,
    own.p AS robot_p, weight - CASE WHEN robot_total > 0 THEN robot_p ELSE fleet_p END AS gap
FROM merge_cpt_edits JOIN learn_cpts fleet USING (cpt, parents, outcome)
LEFT JOIN cpts_per_robot own USING (robot_id, cpt, parents, outcome)
WHERE cpt <> 'prior'
