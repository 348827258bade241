SELECT CAST(c.loaded_at AS DATE) AS day, k.tree_number, count(DISTINCT c.pmid) AS citation_count
FROM (SELECT pmid, loaded_at, unnest(headings).descriptor AS descriptor FROM citations WHERE pmid IS NOT NULL) c
JOIN closure k ON k.descriptor = c.descriptor
WHERE starts_with(k.tree_number, 'A11.')
GROUP BY 1, 2
