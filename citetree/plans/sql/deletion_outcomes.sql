WITH n AS (SELECT DISTINCT pmid, pmid_version, source_file, loaded_at FROM citation_deletes)
SELECT n.pmid, n.pmid_version, n.source_file, n.loaded_at,
       EXISTS (SELECT 1 FROM citations c WHERE c.pmid = n.pmid
               AND coalesce(c.pmid_version, 1) = coalesce(n.pmid_version, 1)
               AND (c.loaded_at < n.loaded_at OR (c.loaded_at = n.loaded_at AND c.source_file <= n.source_file))) AS matched,
       EXISTS (SELECT 1 FROM citations c WHERE c.pmid = n.pmid
               AND coalesce(c.pmid_version, 1) = coalesce(n.pmid_version, 1)
               AND (c.loaded_at > n.loaded_at OR (c.loaded_at = n.loaded_at AND c.source_file > n.source_file))) AS reappears
FROM n
