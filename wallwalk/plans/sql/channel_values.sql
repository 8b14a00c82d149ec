-- The healthy values of the three named channels.
SELECT * FROM (
    SELECT DISTINCT run_id, seq, t_us, unnest(['left', 'front', 'right']) AS channel,
        unnest([sensors[1], sensors[3], sensors[-1]]) AS ir
    FROM readings WHERE kind = 'ir'
)
WHERE ir >= 0
