SELECT c.tree_number, n.name, c.major_count
FROM (SELECT tree_number, count(DISTINCT pmid) AS major_count FROM annotations
      WHERE starts_with(tree_number, 'A11.') AND major_topic = 'Y' GROUP BY tree_number) c
LEFT JOIN names n ON n.tree_number = c.tree_number
