-- The pooled model as one map from 'cpt/parents/outcome' to p, and its prior.
-- uses: learn_cpts
SELECT map(list(cpt || '/' || parents || '/' || outcome), list(p)) AS model, max(p) FILTER (cpt = 'prior') AS prior
FROM learn_cpts
