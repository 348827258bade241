WITH r AS (SELECT DISTINCT ON (source_file, file_pos) source_file, file_pos, pmid, headings FROM citations)
SELECT source_file, file_pos, pmid, d AS descriptor, count(*)::INT AS occurrences
FROM (SELECT source_file, file_pos, pmid, unnest(headings).descriptor AS d FROM r)
WHERE d IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
