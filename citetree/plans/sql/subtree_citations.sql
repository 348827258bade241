SELECT pmid, count(DISTINCT descriptor) AS headings, bool_or(coalesce(major_topic = 'Y', false)) AS major
FROM annotations WHERE starts_with(tree_number, 'A11.') GROUP BY pmid
