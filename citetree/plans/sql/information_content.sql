WITH c AS (SELECT tree_number, count(DISTINCT pmid) AS citation_count FROM annotations GROUP BY tree_number),
t AS (SELECT count(DISTINCT pmid) AS total FROM annotations)
SELECT tree_number, citation_count, ln(t.total / citation_count) AS ic FROM c, t
