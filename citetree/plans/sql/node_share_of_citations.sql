WITH c AS (SELECT tree_number, count(DISTINCT pmid) AS citation_count FROM annotations
           WHERE starts_with(tree_number, 'A11.') GROUP BY tree_number),
t AS (SELECT count(DISTINCT pmid) AS total FROM annotations)
SELECT tree_number, citation_count, citation_count / t.total AS share FROM c, t
