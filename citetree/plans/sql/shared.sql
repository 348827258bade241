placed AS (
  SELECT * FROM descriptor_tree WHERE descriptor IS NOT NULL AND tree_number IS NOT NULL
),
closure_steps AS (
  SELECT descriptor, parts, unnest(generate_series(1, len(parts))) AS k
  FROM (SELECT descriptor, string_split(regexp_replace(tree_number, '\.+$', ''), '.') AS parts FROM placed)
),
closure AS (
  SELECT DISTINCT descriptor, array_to_string(parts[1:k], '.') AS tree_number FROM closure_steps
),
heading_rows AS (
  SELECT pmid, pub_year, journal, status, h.descriptor AS descriptor, h.major_topic AS major_topic
  FROM (SELECT pmid, pub_year, journal, status, unnest(headings) AS h FROM citations WHERE pmid IS NOT NULL)
),
annotations AS (
  SELECT r.pmid, r.descriptor, r.major_topic, c.tree_number, r.pub_year, r.journal, r.status
  FROM heading_rows r JOIN closure c ON r.descriptor = c.descriptor
),
names AS (
  SELECT tree_number, name FROM (
    SELECT tree_number, name, row_number() OVER (PARTITION BY tree_number ORDER BY line_no DESC) AS rn
    FROM descriptor_tree WHERE tree_number IS NOT NULL)
  WHERE rn = 1
),
known AS (
  SELECT DISTINCT descriptor FROM placed
)
