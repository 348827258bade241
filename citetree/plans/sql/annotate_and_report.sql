SELECT c.tree_number, n.name, c.citation_count
FROM (SELECT tree_number, count(DISTINCT pmid) AS citation_count
      FROM annotations WHERE starts_with(tree_number, 'A11.') GROUP BY tree_number) c
LEFT JOIN names n ON n.tree_number = c.tree_number
