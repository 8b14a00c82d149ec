-- uses: belief_map_export, merge_cpt_edits, declared_cells, model_lookup
WITH tuned AS (
    SELECT robot_id, cpt || '/' || parents || '/' || outcome AS cell, weight / sum(weight) OVER same_parents AS p
    FROM merge_cpt_edits JOIN declared_cells USING (cpt, parents, outcome)
    WHERE cpt IN ('bumps', 'wall') AND isfinite(weight) AND weight >= 0
    WINDOW same_parents AS (PARTITION BY robot_id, cpt, parents)
    QUALIFY count(*) OVER same_parents = 4 AND sum(weight) OVER same_parents > 0
), factors AS (
    SELECT run_id, seq, t_us, robot_id, belief AS fleet_belief, door,
        unnest(['bumps/' || door || '/' || bump_cat, 'wall/' || ir_cat || '|' || door || '/' || wall_cat]) AS cell
    FROM (SELECT *, unnest(['True', 'False']) AS door FROM belief_map_export) LEFT JOIN runs USING (run_id)
), weighed AS (
    SELECT run_id, seq, t_us, robot_id, fleet_belief, count(p)::INT AS tuned_cells,
        max(prior) * product(coalesce(p, model[cell], 1)) FILTER (door = 'True') AS with_door,
        (1 - max(prior)) * product(coalesce(p, model[cell], 1)) FILTER (door = 'False') AS without_door
    FROM factors LEFT JOIN tuned USING (robot_id, cell) JOIN model_lookup ON true GROUP BY ALL
)
SELECT run_id, seq, t_us, robot_id, tuned_cells, with_door / nullif(with_door + without_door, 0) AS belief, fleet_belief
FROM weighed
