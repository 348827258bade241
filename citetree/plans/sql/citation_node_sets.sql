SELECT pmid, list(DISTINCT tree_number ORDER BY tree_number) AS nodes, count(DISTINCT tree_number)::INT AS node_count
FROM annotations GROUP BY pmid
