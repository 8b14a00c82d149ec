-- uses: on_time_telemetry AS telemetry, learn_cpts
SELECT * FROM learn_cpts
