SELECT c.tree_number, n.name, len(string_split(c.tree_number, '.'))::INT AS depth, c.citation_count
FROM (SELECT tree_number, count(DISTINCT pmid) AS citation_count FROM annotations GROUP BY tree_number) c
LEFT JOIN names n ON n.tree_number = c.tree_number
