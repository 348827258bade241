WITH s AS (SELECT DISTINCT pmid, descriptor FROM heading_rows WHERE descriptor IN (SELECT descriptor FROM known)),
n AS (SELECT descriptor, count(*) AS n FROM s GROUP BY 1),
both_of AS (SELECT a.descriptor AS a, b.descriptor AS b, count(*) AS n FROM s a JOIN s b ON a.pmid = b.pmid AND a.descriptor <> b.descriptor GROUP BY 1, 2),
linked AS (
  SELECT a, b FROM both_of p JOIN n x ON x.descriptor = a JOIN n y ON y.descriptor = b
  WHERE p.n >= 3 AND p.n * (SELECT count(DISTINCT pmid) FROM s) >= 2 * x.n * y.n
)
SELECT x.b AS descriptor_a, y.b AS descriptor_b, count(*)::INT AS links, list(x.a ORDER BY x.a) AS through
FROM linked x JOIN linked y ON x.a = y.a AND x.b < y.b
WHERE NOT EXISTS (SELECT 1 FROM both_of p WHERE p.a = x.b AND p.b = y.b)
GROUP BY 1, 2 HAVING count(*) >= 2
