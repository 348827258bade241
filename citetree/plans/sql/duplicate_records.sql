SELECT source_file, file_pos, max(pmid) AS pmid, count(*) AS copies
FROM citations GROUP BY 1, 2 HAVING count(*) > 1
