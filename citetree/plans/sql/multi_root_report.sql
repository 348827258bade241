WITH roots AS (
  SELECT DISTINCT string_split(tree_number, '.')[1] AS root FROM descriptor_tree WHERE tree_number IS NOT NULL),
counts AS (SELECT tree_number, count(DISTINCT pmid) AS citation_count FROM annotations GROUP BY tree_number)
SELECT r.root, c.tree_number, n.name, c.citation_count
FROM roots r JOIN counts c ON starts_with(c.tree_number, r.root || '.')
LEFT JOIN names n ON n.tree_number = c.tree_number
