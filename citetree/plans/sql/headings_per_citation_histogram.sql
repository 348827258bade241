SELECT len(headings)::INT AS heading_count, count(*) AS records FROM citations GROUP BY 1
