SELECT pub_year, rank::INT AS rank, descriptor, citations FROM (
  SELECT pub_year, descriptor, citations,
         row_number() OVER (PARTITION BY pub_year ORDER BY citations DESC, descriptor) AS rank
  FROM (SELECT pub_year, descriptor, count(DISTINCT pmid) AS citations FROM heading_rows
        WHERE pub_year IS NOT NULL AND descriptor IN (SELECT descriptor FROM known) GROUP BY 1, 2))
WHERE rank <= 10
