-- The rows of classified, which the using statement supplies, with their belief.
-- uses: model_lookup
SELECT c.*,
    prior * coalesce(model['bumps/True/' || bump_cat], 1)
        * coalesce(model['wall/' || ir_cat || '|True/' || wall_cat], 1) AS with_door,
    (1 - prior) * coalesce(model['bumps/False/' || bump_cat], 1)
        * coalesce(model['wall/' || ir_cat || '|False/' || wall_cat], 1) AS without_door,
    with_door / (with_door + without_door) AS belief
FROM classified c JOIN model_lookup ON true
