WITH r AS (
  SELECT DISTINCT ON (source_file, file_pos) pmid, coalesce(pmid_version, 1) AS version, loaded_at, source_file,
         file_pos, list_sort(list_distinct(list_filter(coalesce([h.descriptor FOR h IN headings], []), lambda d: d IS NOT NULL))) AS ds
  FROM citations WHERE pmid IS NOT NULL),
w AS (
  SELECT *, lag(ds) OVER k AS prev_ds, lag(source_file) OVER k AS prev_file, lag(file_pos) OVER k AS prev_pos
  FROM r WINDOW k AS (PARTITION BY pmid, version ORDER BY loaded_at, source_file, file_pos)),
d AS (
  SELECT pmid, version::INT AS pmid_version, source_file, file_pos, prev_file AS previous_source_file,
         prev_pos AS previous_file_pos,
         list_sort(list_filter(ds, lambda x: NOT list_contains(prev_ds, x))) AS added,
         list_sort(list_filter(prev_ds, lambda x: NOT list_contains(ds, x))) AS removed
  FROM w WHERE prev_file IS NOT NULL)
SELECT * FROM d WHERE len(added) > 0 OR len(removed) > 0
