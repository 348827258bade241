SELECT tree_number, array_to_string(parts[1:k], '.') AS ancestor, k::INT AS depth
FROM (
  SELECT tree_number, parts, unnest(generate_series(1, len(parts))) AS k
  FROM (SELECT DISTINCT tree_number, string_split(regexp_replace(tree_number, '\.+$', ''), '.') AS parts
        FROM descriptor_tree WHERE tree_number IS NOT NULL))
