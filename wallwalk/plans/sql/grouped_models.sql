-- One model per value of grp in row_groups(grp, run_id, seq), which the using statement supplies.
-- uses: declared_cells, row_cells
WITH counts AS (
    SELECT grp, cpt, parents, seen, count(*) AS k FROM row_groups JOIN row_cells USING (run_id, seq) GROUP BY ALL
)
SELECT g.grp, d.cpt, d.parents, outcome, coalesce(sum(k) FILTER (seen = outcome), 0)::BIGINT AS n,
    coalesce(sum(k), 0)::BIGINT AS total,
    CASE WHEN d.cpt IN ('bumps', 'wall') THEN (n + 1) / (total + 4) WHEN total > 0 THEN n / total
         WHEN d.cpt = 'door' THEN 0.1 END AS p
FROM (SELECT DISTINCT grp FROM row_groups) g JOIN declared_cells d ON true
LEFT JOIN counts c ON c.grp IS NOT DISTINCT FROM g.grp AND c.cpt = d.cpt AND c.parents = d.parents
GROUP BY g.grp, d.cpt, d.parents, outcome
