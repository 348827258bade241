SELECT tree_number,
       list(DISTINCT descriptor ORDER BY descriptor) FILTER (WHERE descriptor IS NOT NULL) AS descriptors,
       list(DISTINCT name ORDER BY name) FILTER (WHERE name IS NOT NULL) AS names,
       (SELECT n.name FROM names n WHERE n.tree_number = d.tree_number) AS chosen_name
FROM descriptor_tree d WHERE tree_number IS NOT NULL
GROUP BY tree_number
HAVING count(DISTINCT descriptor) >= 2 OR count(DISTINCT name) >= 2
