WITH parts AS (
  SELECT string_split(regexp_replace(tree_number, '\.+$', ''), '.') AS p
  FROM descriptor_tree WHERE tree_number IS NOT NULL),
nodes AS (
  SELECT DISTINCT p[1:k] AS seg FROM (SELECT p, unnest(generate_series(1, len(p))) AS k FROM parts))
SELECT array_to_string(seg[1:len(seg) - 1], '.') AS parent,
       array_to_string(seg, '.') AS child,
       EXISTS (SELECT 1 FROM descriptor_tree d WHERE d.tree_number = array_to_string(seg, '.')) AS has_line
FROM nodes WHERE len(seg) >= 2
