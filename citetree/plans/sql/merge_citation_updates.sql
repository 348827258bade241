WITH ev AS (
  SELECT pmid, coalesce(pmid_version, 1) AS version, loaded_at, source_file, 0 AS kind, file_pos,
         status, date_revised, pub_year, journal, title, abstract, headings
  FROM citations WHERE pmid IS NOT NULL
  UNION ALL
  SELECT pmid, coalesce(pmid_version, 1), loaded_at, source_file, 1, 0,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM citation_deletes WHERE pmid IS NOT NULL),
last AS (
  SELECT *, row_number() OVER (PARTITION BY pmid, version ORDER BY loaded_at DESC, source_file DESC, kind DESC, file_pos DESC) AS rn
  FROM ev)
SELECT pmid, version::INT AS pmid_version, source_file, file_pos, loaded_at, status, date_revised, pub_year,
       journal, title, abstract, headings
FROM last WHERE rn = 1 AND kind = 0
