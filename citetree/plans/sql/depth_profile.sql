SELECT len(string_split(tree_number, '.'))::INT AS depth, count(DISTINCT tree_number) AS nodes,
       count(*) AS annotations, count(DISTINCT pmid) AS citations
FROM annotations WHERE starts_with(tree_number, 'A11.') GROUP BY 1
