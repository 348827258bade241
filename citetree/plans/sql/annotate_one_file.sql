SELECT a.pmid, a.descriptor, a.major_topic, c.tree_number
FROM (SELECT pmid, h.descriptor AS descriptor, h.major_topic AS major_topic
      FROM (SELECT pmid, unnest(headings) AS h FROM citations
            WHERE pmid IS NOT NULL AND source_file = (SELECT min(source_file) FROM citations))) a
JOIN closure c ON c.descriptor = a.descriptor
