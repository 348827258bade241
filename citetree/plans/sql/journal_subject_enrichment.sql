WITH nodes AS (SELECT DISTINCT pmid, tree_number FROM annotations),
journals AS (SELECT DISTINCT pmid, journal FROM citations WHERE pmid IN (SELECT pmid FROM nodes) AND journal IS NOT NULL),
n AS (SELECT tree_number, count(*) AS n FROM nodes GROUP BY 1),
j AS (SELECT journal, count(*) AS j FROM journals GROUP BY 1),
k AS (SELECT journal, tree_number, count(*) AS k FROM nodes JOIN journals USING (pmid) GROUP BY 1, 2),
t AS (SELECT *, (SELECT count(DISTINCT pmid) FROM nodes) AS total FROM k JOIN n USING (tree_number) JOIN j USING (journal)),
cells AS (
  SELECT journal, tree_number, k, j * n / total AS expected, unnest([
    {'o': k, 'e': j * n / total}, {'o': j - k, 'e': j * (total - n) / total},
    {'o': n - k, 'e': (total - j) * n / total}, {'o': total - j - n + k, 'e': (total - j) * (total - n) / total}]) AS c
  FROM t)
SELECT journal, tree_number, k AS citations, expected, 2 * sum(CASE WHEN c.o > 0 THEN c.o * ln(c.o / c.e) ELSE 0 END) AS score
FROM cells GROUP BY 1, 2, 3, 4 HAVING k > expected AND k >= 5 AND score >= 10.83
