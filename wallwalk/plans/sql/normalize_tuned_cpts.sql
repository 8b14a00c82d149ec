-- uses: merge_cpt_edits
SELECT robot_id, cpt, parents, outcome, weight,
    coalesce(weight / nullif(sum(weight) OVER (PARTITION BY robot_id, cpt, parents), 0), 0) AS p
FROM merge_cpt_edits WHERE cpt IN ('bumps', 'wall') AND isfinite(weight) AND weight >= 0
