WITH sizes AS (SELECT descriptor, count(*) AS nodes FROM closure GROUP BY descriptor),
rec AS (
  SELECT source_file, max(loaded_at) AS loaded_at, count(*) AS records,
         count(*) FILTER (WHERE headings IS NULL OR len(headings) = 0) AS records_without_headings,
         count(*) FILTER (WHERE pmid IS NULL) AS null_pmid_records,
         coalesce(sum(len(headings)), 0)::BIGINT AS headings,
         count(DISTINCT pmid) AS citations
  FROM citations GROUP BY source_file),
h AS (
  SELECT v.source_file,
         count(*) FILTER (WHERE s.nodes IS NULL) AS unknown_headings,
         coalesce(sum(s.nodes) FILTER (WHERE v.pmid IS NOT NULL), 0)::BIGINT AS annotations
  FROM (SELECT source_file, pmid, unnest(headings).descriptor AS descriptor FROM citations) v
  LEFT JOIN sizes s ON s.descriptor = v.descriptor GROUP BY v.source_file)
SELECT rec.source_file, rec.loaded_at, rec.records, rec.records_without_headings, rec.null_pmid_records,
       rec.headings, coalesce(h.unknown_headings, 0) AS unknown_headings, coalesce(h.annotations, 0) AS annotations,
       rec.citations
FROM rec LEFT JOIN h ON h.source_file = rec.source_file
