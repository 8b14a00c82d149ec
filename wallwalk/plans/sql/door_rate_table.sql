-- uses: learn_cpts, declared_cells
SELECT split_part(parents, '|', 1) AS bump_cat, split_part(parents, '|', 2) AS wall_cat, ordinal, total,
    n AS door_rows, round_even(p * 100, 0) / 100 AS p_door
FROM learn_cpts JOIN declared_cells USING (cpt, parents, outcome) WHERE cpt = 'door'
