-- uses: learn_cpts
SELECT * REPLACE (CASE WHEN total > 0 THEN n / total ELSE 0 END AS p) FROM learn_cpts WHERE cpt IN ('bumps', 'wall')
