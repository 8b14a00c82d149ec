-- uses: collisions, known_positions
WITH cells AS (
    SELECT corridor_id, floor(x / 250)::BIGINT AS cell_x, floor(y / 250)::BIGINT AS cell_y, count(*) AS collisions,
        count(DISTINCT run_id) AS n_runs
    FROM collisions ASOF JOIN known_positions USING (run_id, t_us) JOIN runs USING (run_id)
    WHERE corridor_id IS NOT NULL GROUP BY ALL
)
SELECT corridor_id,
    (row_number() OVER (PARTITION BY corridor_id ORDER BY collisions DESC, cell_x, cell_y))::INT AS place,
    * EXCLUDE (corridor_id)
FROM cells QUALIFY place <= 5
