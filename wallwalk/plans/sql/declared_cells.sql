-- The 49 cells of a model. ordinal numbers a table's combinations of parents.
WITH door(d, dn) AS (VALUES ('False', 0), ('True', 1)),
    bump(b, bn) AS (VALUES ('0', 0), ('1', 1), ('2', 2), ('More than 2', 3)),
    ir(i, irn) AS (VALUES ('Low', 0), ('Medium', 1), ('High', 2)),
    wall(w, wn) AS (
        VALUES ('Very Close (0-500)', 0), ('Close (500-1500)', 1), ('Moderate (1500-3000)', 2), ('Far (>3000)', 3))
SELECT 'prior' AS cpt, '' AS parents, 'True' AS outcome, 1 AS ordinal
UNION ALL SELECT 'bumps', d, b, dn + 1 FROM door, bump
UNION ALL SELECT 'wall', i || '|' || d, w, irn * 2 + dn + 1 FROM ir, door, wall
UNION ALL SELECT 'door', b || '|' || w, 'True', bn * 4 + wn + 1 FROM bump, wall
