-- uses: merge_cpt_edits, declared_cells
WITH by_parents AS (
    SELECT robot_id, cpt, parents, count(*) - count(weight) AS absent,
        count(*) FILTER (weight < 0 OR weight > 1) AS out_of_range, coalesce(sum(weight), 0) AS weight
    FROM (SELECT DISTINCT robot_id FROM cpt_edits) JOIN declared_cells ON cpt <> 'prior'
    LEFT JOIN merge_cpt_edits USING (robot_id, cpt, parents, outcome)
    GROUP BY ALL
), strays AS (
    SELECT robot_id, count(*) AS n FROM merge_cpt_edits
    ANTI JOIN (SELECT * FROM declared_cells WHERE cpt <> 'prior') USING (cpt, parents, outcome)
    GROUP BY ALL
), counted AS (
    SELECT robot_id, coalesce(n, 0) AS undeclared, sum(absent)::BIGINT AS absent,
        sum(out_of_range)::BIGINT AS out_of_range,
        count(*) FILTER (cpt <> 'door' AND abs(weight - 1) > 0.025) AS bad_sums
    FROM by_parents LEFT JOIN strays USING (robot_id) GROUP BY ALL
)
SELECT *, undeclared + absent + out_of_range + bad_sums = 0 AS usable FROM counted
