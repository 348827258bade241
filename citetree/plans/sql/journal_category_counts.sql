SELECT journal, string_split(tree_number, '.')[1] AS root, count(DISTINCT pmid) AS citation_count
FROM annotations GROUP BY 1, 2
