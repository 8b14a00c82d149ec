-- uses: run_legs
SELECT corridor_id, count(DISTINCT run_id) AS n_runs, count(*) FILTER (leg = 2 AND status = 'completed') AS finished,
    count(*) FILTER (status = 'overrun') AS overrun, n_runs - finished - overrun AS unfinished,
    count(*) FILTER (leg = 2) AS switched, median(end_us / 1e6) FILTER (leg = 2) AS median_finish_s
FROM run_legs JOIN runs USING (run_id) WHERE program = 'two_leg' GROUP BY corridor_id
