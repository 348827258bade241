SELECT journal, rank::INT AS rank, tree_number, citations FROM (
  SELECT journal, tree_number, citations,
         row_number() OVER (PARTITION BY journal ORDER BY citations DESC, tree_number) AS rank
  FROM (SELECT journal, tree_number, count(DISTINCT pmid) AS citations FROM annotations
        WHERE starts_with(tree_number, 'A11.') GROUP BY 1, 2))
WHERE rank <= 5
