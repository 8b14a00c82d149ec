-- uses: declared_cells, row_cells
SELECT cpt, parents, outcome, count(*) FILTER (seen = outcome) AS n, count(seen) AS total,
    CASE WHEN cpt IN ('bumps', 'wall') THEN (n + 1) / (total + 4) WHEN total > 0 THEN n / total
         WHEN cpt = 'door' THEN 0.1 END AS p
FROM declared_cells LEFT JOIN row_cells USING (cpt, parents)
GROUP BY cpt, parents, outcome
