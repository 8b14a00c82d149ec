-- uses: rows_by_surface_speed AS row_groups, grouped_models
SELECT grp.surface, grp.speed, * EXCLUDE (grp) FROM grouped_models
