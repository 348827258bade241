WITH a AS (SELECT *, string_split(tree_number, '.')[1] AS root FROM annotations)
SELECT a.root, n.name, count(DISTINCT a.pmid) AS citation_count,
       count(*) FILTER (WHERE a.tree_number = a.root) AS headings
FROM a LEFT JOIN names n ON n.tree_number = a.root
GROUP BY a.root, n.name
