-- uses: door_evidence
WITH RECURSIVE settings AS (
    SELECT row_number() OVER (ORDER BY jump_threshold, min_score, cooldown_s) AS setting, *
    FROM unnest([10, 20, 50, 200]) a(jump_threshold), unnest([0.6, 0.85, 0.95]::DOUBLE[]) b(min_score),
        unnest([2, 5, 10]) c(cooldown_s)
), found AS MATERIALIZED (
    SELECT setting, run_id, t_us, cooldown_s FROM door_evidence JOIN settings
        ON rise > jump_threshold AND CASE WHEN b2 THEN 0.95 WHEN b1 THEN 0.85 ELSE 0.6 END::DOUBLE >= min_score
), accepted(setting, run_id, door_us) AS (
    SELECT setting, run_id, min(t_us) FROM found GROUP BY ALL
    UNION ALL
    SELECT setting, run_id, min(t_us) FROM accepted JOIN found USING (setting, run_id)
    WHERE t_us > door_us + cooldown_s * 1000000 GROUP BY ALL
)
SELECT jump_threshold, min_score, cooldown_s,
    (SELECT count(*) FROM found WHERE setting = s.setting) AS candidates,
    (SELECT count(*) FROM accepted WHERE setting = s.setting) AS doors,
    (SELECT count(DISTINCT run_id) FROM accepted WHERE setting = s.setting) AS runs_with_doors
FROM settings s
