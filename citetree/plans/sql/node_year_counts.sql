SELECT tree_number, pub_year, count(DISTINCT pmid) AS citation_count
FROM annotations WHERE starts_with(tree_number, 'A11.') AND pub_year IS NOT NULL
GROUP BY tree_number, pub_year
