WITH ev AS (
  SELECT pmid, coalesce(pmid_version, 1) AS version, loaded_at, source_file, 0 AS kind, file_pos, headings
  FROM citations WHERE pmid IS NOT NULL
  UNION ALL
  SELECT pmid, coalesce(pmid_version, 1), loaded_at, source_file, 1, 0, NULL
  FROM citation_deletes WHERE pmid IS NOT NULL),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pmid, version
                   ORDER BY loaded_at DESC, source_file DESC, kind DESC, file_pos DESC) AS rn FROM ev)
  WHERE rn = 1 AND kind = 0),
h AS (SELECT pmid, unnest(headings) AS x FROM cur)
SELECT h.pmid, h.x.descriptor AS descriptor, h.x.major_topic AS major_topic, c.tree_number
FROM h JOIN closure c ON c.descriptor = h.x.descriptor
