-- The collected ticks as telemetry.
-- uses: collect_telemetry
SELECT *, t_us AS seq FROM collect_telemetry
