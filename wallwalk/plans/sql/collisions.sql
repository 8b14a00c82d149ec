SELECT DISTINCT run_id, seq, t_us FROM readings WHERE kind = 'bump'
