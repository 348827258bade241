WITH y AS (
  SELECT descriptor,
         count(DISTINCT pmid) FILTER (WHERE pub_year = 2024) AS before,
         count(DISTINCT pmid) FILTER (WHERE pub_year = 2025) AS now
  FROM heading_rows WHERE descriptor IN (SELECT descriptor FROM known) GROUP BY descriptor)
SELECT row_number() OVER (ORDER BY now / before DESC, descriptor)::INT AS rank,
       descriptor, before, now, now / before AS growth
FROM y WHERE before >= 10
ORDER BY growth DESC, descriptor LIMIT 20
