SELECT descriptor, list(tree_number ORDER BY tree_number) AS nodes, count(*)::INT AS node_count
FROM closure GROUP BY descriptor
