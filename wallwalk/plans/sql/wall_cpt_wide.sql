-- uses: learn_cpts, declared_cells
SELECT split_part(parents, '|', 1) AS ir_cat, parents LIKE '%True' AS door, ordinal, total,
    max(shown) FILTER (outcome = 'Very Close (0-500)') AS p_very_close,
    max(shown) FILTER (outcome = 'Close (500-1500)') AS p_close,
    max(shown) FILTER (outcome = 'Moderate (1500-3000)') AS p_moderate,
    max(shown) FILTER (outcome = 'Far (>3000)') AS p_far
FROM (SELECT *, round_even(p * 100, 0) / 100 AS shown FROM learn_cpts) JOIN declared_cells USING (cpt, parents, outcome)
WHERE cpt = 'wall' GROUP BY ALL
