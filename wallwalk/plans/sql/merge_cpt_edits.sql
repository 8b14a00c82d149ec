SELECT robot_id, cpt, parents, outcome, weight, edit_id, edited_at FROM cpt_edits
QUALIFY row_number() OVER (PARTITION BY robot_id, cpt, parents, outcome ORDER BY edited_at DESC, edit_id DESC) = 1
    AND NOT isnan(weight)
