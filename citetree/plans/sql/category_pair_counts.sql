WITH s AS (SELECT DISTINCT pmid, string_split(tree_number, '.')[1] AS root FROM annotations)
SELECT a.root AS root_a, b.root AS root_b, count(*) AS citations
FROM s a JOIN s b ON a.pmid = b.pmid AND a.root < b.root GROUP BY 1, 2
