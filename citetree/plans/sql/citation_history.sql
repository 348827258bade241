WITH ev AS (
  SELECT DISTINCT pmid, coalesce(pmid_version, 1) AS version, loaded_at, source_file, 0 AS kind, file_pos FROM citations WHERE pmid IS NOT NULL
  UNION
  SELECT pmid, coalesce(pmid_version, 1), loaded_at, source_file, 1, 0 FROM citation_deletes WHERE pmid IS NOT NULL),
after_file AS (
  SELECT * FROM ev
  QUALIFY row_number() OVER (PARTITION BY pmid, version, loaded_at, source_file ORDER BY kind DESC, file_pos DESC) = 1),
states AS (
  SELECT *, lead(loaded_at) OVER w AS valid_to, lead(kind) OVER w AS next_kind
  FROM after_file WINDOW w AS (PARTITION BY pmid, version ORDER BY loaded_at, source_file))
SELECT pmid, version::INT AS pmid_version, source_file, file_pos, loaded_at AS valid_from, valid_to,
       CASE next_kind WHEN 0 THEN 'replaced' WHEN 1 THEN 'deleted' END AS ended_by
FROM states WHERE kind = 0
