WITH nodes AS (SELECT DISTINCT tree_number FROM closure),
chain AS (
  SELECT tree_number, s AS steps,
         array_to_string(string_split(tree_number, '.')[1:len(string_split(tree_number, '.')) - s], '.') AS ancestor
  FROM (SELECT tree_number, unnest(generate_series(0, len(string_split(tree_number, '.')) - 1)) AS s FROM nodes)),
hits AS (
  SELECT c.tree_number, c.ancestor, n.name, c.steps,
         row_number() OVER (PARTITION BY c.tree_number ORDER BY c.steps) AS rn
  FROM chain c JOIN names n ON n.tree_number = c.ancestor WHERE n.name IS NOT NULL)
SELECT nodes.tree_number, h.ancestor AS named_ancestor, h.name, h.steps::INT AS steps
FROM nodes LEFT JOIN (SELECT * FROM hits WHERE rn = 1) h ON h.tree_number = nodes.tree_number
