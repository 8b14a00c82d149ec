-- uses: rows_by_robot AS row_groups, grouped_models
SELECT grp AS robot_id, * EXCLUDE (grp) FROM grouped_models
