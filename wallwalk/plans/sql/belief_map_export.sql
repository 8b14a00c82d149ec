-- uses: telemetry_evidence AS classified, beliefs
SELECT run_id, seq, t_us, bump_cat, ir_cat, wall_cat, belief FROM beliefs
