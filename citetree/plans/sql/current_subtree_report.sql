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
a AS (SELECT h.pmid, c.tree_number FROM (SELECT pmid, unnest(headings).descriptor AS d FROM cur) h
      JOIN closure c ON c.descriptor = h.d WHERE starts_with(c.tree_number, 'A11.'))
SELECT a.tree_number, n.name, count(DISTINCT a.pmid) AS citation_count
FROM a LEFT JOIN names n ON n.tree_number = a.tree_number GROUP BY a.tree_number, n.name
