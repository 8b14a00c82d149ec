-- uses: logs_in_line_order AS telemetry, learn_cpts
SELECT * REPLACE (round_even(p * 100, 0) / 100 AS p) FROM learn_cpts
