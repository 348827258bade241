WITH r AS (SELECT DISTINCT ON (source_file, file_pos) * FROM citations WHERE pmid IS NOT NULL),
d AS (SELECT pmid, count(*) AS deletes FROM citation_deletes GROUP BY pmid)
SELECT r.pmid, count(*) AS records, count(DISTINCT source_file) AS files,
       count(DISTINCT coalesce(pmid_version, 1)) AS versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, coalesce(max(d.deletes), 0) AS deletes
FROM r LEFT JOIN d ON d.pmid = r.pmid GROUP BY r.pmid
