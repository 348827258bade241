WITH a AS (SELECT DISTINCT journal, pub_year, pmid, string_split(tree_number, '.')[1] AS root FROM annotations WHERE pub_year IS NOT NULL),
years AS (
  SELECT journal, pub_year, count(DISTINCT pmid) AS total, lag(pub_year) OVER (PARTITION BY journal ORDER BY pub_year) AS previous_year
  FROM a GROUP BY 1, 2),
shares AS (
  SELECT a.journal, a.pub_year, a.root, count(*) / any_value(y.total) AS share
  FROM a JOIN years y ON y.journal = a.journal AND y.pub_year = a.pub_year GROUP BY 1, 2, 3),
wanted AS (
  SELECT y.journal, y.pub_year, y.previous_year, s.root
  FROM years y JOIN shares s ON s.journal = y.journal AND s.pub_year IN (y.pub_year, y.previous_year)
  WHERE y.previous_year IS NOT NULL GROUP BY ALL)
SELECT w.journal, w.pub_year, w.root, w.previous_year, coalesce(n.share, 0) AS share, coalesce(p.share, 0) AS previous_share,
       coalesce(n.share, 0) - coalesce(p.share, 0) AS change
FROM wanted w
LEFT JOIN shares n ON n.journal = w.journal AND n.pub_year = w.pub_year AND n.root = w.root
LEFT JOIN shares p ON p.journal = w.journal AND p.pub_year = w.previous_year AND p.root = w.root
