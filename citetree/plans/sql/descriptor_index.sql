SELECT descriptor, list(tree_number ORDER BY line_no) AS tree_numbers, count(*)::INT AS line_count
FROM placed GROUP BY descriptor
