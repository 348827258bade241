WITH r AS (SELECT DISTINCT ON (source_file, file_pos) * FROM citations),
h AS (SELECT source_file, file_pos, unnest(headings) AS x FROM r),
c AS (
  SELECT source_file, file_pos,
         count(*) FILTER (WHERE x.descriptor IS NULL) AS null_descriptor,
         count(*) FILTER (WHERE x.descriptor IS NOT NULL AND NOT regexp_full_match(x.descriptor, 'D[0-9]{6}')) AS malformed_descriptor,
         count(*) FILTER (WHERE x.major_topic IS NULL OR x.major_topic NOT IN ('Y', 'N')) AS bad_major_topic
  FROM h GROUP BY 1, 2)
SELECT source_file, file_pos, pmid, 'null_pmid' AS reason, 0 AS bad_headings FROM r WHERE pmid IS NULL
UNION ALL SELECT r.source_file, r.file_pos, r.pmid, 'null_descriptor', c.null_descriptor::INT
  FROM r JOIN c USING (source_file, file_pos) WHERE c.null_descriptor > 0
UNION ALL SELECT r.source_file, r.file_pos, r.pmid, 'malformed_descriptor', c.malformed_descriptor::INT
  FROM r JOIN c USING (source_file, file_pos) WHERE c.malformed_descriptor > 0
UNION ALL SELECT r.source_file, r.file_pos, r.pmid, 'bad_major_topic', c.bad_major_topic::INT
  FROM r JOIN c USING (source_file, file_pos) WHERE c.bad_major_topic > 0
