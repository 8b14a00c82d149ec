-- uses: telemetry_evidence, model_lookup
SELECT run_id, seq, ir_cat, door, p[1] AS p_very_close, p[2] AS p_close, p[3] AS p_moderate, p[4] AS p_far
FROM (
    SELECT *, list_transform(
        ['Very Close (0-500)', 'Close (500-1500)', 'Moderate (1500-3000)', 'Far (>3000)'],
        lambda wall: coalesce(door::INT, prior) * model['wall/' || ir_cat || '|True/' || wall]
            + (1 - coalesce(door::INT, prior)) * model['wall/' || ir_cat || '|False/' || wall]) AS p
    FROM telemetry_evidence JOIN model_lookup ON true WHERE ir_cat IS NOT NULL
)
