WITH v AS (SELECT pmid, h.descriptor AS descriptor FROM (SELECT pmid, unnest(headings) AS h FROM citations))
SELECT descriptor, count(*) AS headings, count(DISTINCT pmid) AS citations,
       coalesce(upper(regexp_replace(descriptor, '^\s+|\s+$', '', 'g')) IN (SELECT descriptor FROM known), false) AS fixable
FROM v WHERE descriptor IS NULL OR descriptor NOT IN (SELECT descriptor FROM known)
GROUP BY descriptor
