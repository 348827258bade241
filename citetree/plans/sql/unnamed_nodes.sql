SELECT a.tree_number, (n.tree_number IS NOT NULL) AS has_line, count(DISTINCT a.pmid) AS citations
FROM annotations a LEFT JOIN names n ON n.tree_number = a.tree_number
WHERE n.name IS NULL GROUP BY a.tree_number, n.tree_number
