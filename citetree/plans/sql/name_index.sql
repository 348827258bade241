SELECT n.tree_number, n.name, c.claims
FROM names n JOIN (
  SELECT tree_number, count(DISTINCT descriptor)::INT AS claims
  FROM descriptor_tree WHERE tree_number IS NOT NULL GROUP BY tree_number) c
ON c.tree_number = n.tree_number
