WITH nodes AS (SELECT tree_number, count(*) AS descriptors FROM closure GROUP BY tree_number)
SELECT a.tree_number, a.descriptors,
       (SELECT count(*) FROM nodes b WHERE starts_with(b.tree_number, a.tree_number || '.')) AS descendants,
       len(string_split(a.tree_number, '.'))::INT AS depth
FROM nodes a
