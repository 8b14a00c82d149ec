WITH arrivals AS (
    SELECT run_id, seq, count(*) AS copies, epoch_us(received_at) - epoch_us(ts) AS delay,
        min(received_at) OVER (PARTITION BY run_id ORDER BY seq DESC) < received_at AS passed
    FROM readings GROUP BY run_id, seq, ts, received_at
)
SELECT run_id, count(*) AS records, sum(copies - 1)::BIGINT AS repeats, max(seq) - min(seq) + 1 - records AS lost,
    count(*) FILTER (passed) AS overtaken, count(*) FILTER (delay > 60000000) AS late, max(delay) AS max_delay_us
FROM arrivals GROUP BY run_id
