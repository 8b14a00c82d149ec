-- uses: rows_by_week AS row_groups, grouped_models
SELECT week_start, cpt, parents, total, previous_week, sum(abs(change)) / 2 AS drift
FROM (
    SELECT grp AS week_start, cpt, parents, total, lag(grp) OVER cell AS previous_week, p - lag(p) OVER cell AS change
    FROM grouped_models WHERE cpt IN ('bumps', 'wall')
    WINDOW cell AS (PARTITION BY cpt, parents, outcome ORDER BY grp)
)
GROUP BY ALL
