-- uses: learn_cpts
SELECT * REPLACE (round_even(
    CASE WHEN cpt <> 'bumps' THEN p WHEN total > 0 THEN (n / total + 1) / 5 ELSE 0.25 END * 100, 0) / 100 AS p)
FROM learn_cpts
