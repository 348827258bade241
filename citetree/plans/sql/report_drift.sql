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
now AS (SELECT c.tree_number, count(DISTINCT h.pmid) AS n
        FROM (SELECT pmid, unnest(headings).descriptor AS d FROM cur) h JOIN closure c ON c.descriptor = h.d
        WHERE starts_with(c.tree_number, 'A11.') GROUP BY 1),
was AS (SELECT tree_number, count(DISTINCT pmid) AS n FROM annotations WHERE starts_with(tree_number, 'A11.') GROUP BY 1),
nodes AS (SELECT tree_number FROM now UNION SELECT tree_number FROM was)
SELECT nodes.tree_number, names.name, coalesce(was.n, 0) AS delivered_count, coalesce(now.n, 0) AS current_count,
       coalesce(was.n, 0) - coalesce(now.n, 0) AS removed
FROM nodes LEFT JOIN was USING (tree_number) LEFT JOIN now USING (tree_number)
LEFT JOIN names ON names.tree_number = nodes.tree_number
