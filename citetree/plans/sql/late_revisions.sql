WITH r AS (SELECT DISTINCT ON (source_file, file_pos) pmid, source_file, file_pos, loaded_at, date_revised
           FROM citations WHERE pmid IS NOT NULL AND date_revised IS NOT NULL),
w AS (SELECT *, max(date_revised) OVER (PARTITION BY pmid ORDER BY loaded_at, source_file, file_pos
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_date_revised
      FROM r)
SELECT pmid, source_file, file_pos, date_revised, prior_date_revised FROM w WHERE date_revised < prior_date_revised
