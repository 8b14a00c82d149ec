-- uses: learn_cpts, declared_cells
SELECT parents = 'True' AS door, ordinal, total,
    max(shown) FILTER (outcome = '0') AS p_none, max(shown) FILTER (outcome = '1') AS p_one,
    max(shown) FILTER (outcome = '2') AS p_two, max(shown) FILTER (outcome = 'More than 2') AS p_more
FROM (SELECT *, round_even(p * 100, 0) / 100 AS shown FROM learn_cpts) JOIN declared_cells USING (cpt, parents, outcome)
WHERE cpt = 'bumps' GROUP BY ALL
