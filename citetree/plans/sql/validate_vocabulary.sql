WITH f AS (
  SELECT *, min(line_no) OVER (PARTITION BY descriptor, name, tree_number) AS first_line FROM descriptor_tree)
SELECT line_no, reason FROM (
  SELECT line_no, 'short_line' AS reason FROM f WHERE descriptor IS NULL OR tree_number IS NULL
  UNION ALL SELECT line_no, 'malformed_descriptor' FROM f
    WHERE descriptor IS NOT NULL AND NOT regexp_full_match(descriptor, 'D[0-9]{6}')
  UNION ALL SELECT line_no, 'malformed_tree_number' FROM f
    WHERE tree_number IS NOT NULL AND NOT regexp_full_match(tree_number, '[A-Z][0-9]{2}(\.[0-9]{3})*')
  UNION ALL SELECT line_no, 'null_name' FROM f WHERE name IS NULL
  UNION ALL SELECT line_no, 'extra_field' FROM f WHERE extra IS NOT NULL
  UNION ALL SELECT line_no, 'repeated_line' FROM f WHERE line_no > first_line)
