WITH q AS (
  SELECT pmid, descriptor, unnest(qs).qualifier AS qualifier
  FROM (SELECT pmid, h.descriptor AS descriptor, h.qualifiers AS qs
        FROM (SELECT pmid, unnest(headings) AS h FROM citations WHERE pmid IS NOT NULL)))
SELECT c.tree_number, n.name, q.qualifier, count(DISTINCT q.pmid) AS citation_count
FROM q JOIN closure c ON c.descriptor = q.descriptor
LEFT JOIN names n ON n.tree_number = c.tree_number
WHERE starts_with(c.tree_number, 'A11.') AND q.qualifier IS NOT NULL
GROUP BY c.tree_number, n.name, q.qualifier
