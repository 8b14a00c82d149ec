-- uses: collected_rows AS telemetry, learn_cpts
SELECT * FROM learn_cpts
