WITH s AS (SELECT DISTINCT pmid, descriptor FROM heading_rows WHERE descriptor IN (SELECT descriptor FROM known)),
n AS (SELECT pmid, count(*) AS n FROM s GROUP BY pmid HAVING count(*) >= 5),
s5 AS (SELECT s.* FROM s JOIN n USING (pmid)),
i AS (SELECT a.pmid AS pmid_a, b.pmid AS pmid_b, count(*) AS shared
      FROM s5 a JOIN s5 b ON a.descriptor = b.descriptor AND a.pmid < b.pmid GROUP BY 1, 2)
SELECT i.pmid_a, i.pmid_b, i.shared / (na.n + nb.n - i.shared) AS jaccard
FROM i JOIN n na ON na.pmid = i.pmid_a JOIN n nb ON nb.pmid = i.pmid_b
WHERE i.shared / (na.n + nb.n - i.shared) >= 0.8
