WITH files AS (
  SELECT source_file, loaded_at, max(date_revised) AS max_date FROM citations GROUP BY 1, 2),
marks AS (
  SELECT source_file,
         max(max_date) OVER (ORDER BY loaded_at, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 30 DAY AS watermark
  FROM files),
kept AS (
  SELECT c.pmid, c.date_revised FROM citations c JOIN marks m ON m.source_file = c.source_file
  WHERE c.date_revised IS NOT NULL AND (m.watermark IS NULL OR c.date_revised >= m.watermark))
SELECT CAST(date_trunc('week', date_revised) AS DATE) AS week_start, count(*) AS records, count(DISTINCT pmid) AS citations
FROM kept GROUP BY 1
