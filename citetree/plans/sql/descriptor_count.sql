SELECT count(DISTINCT descriptor) AS descriptors, count(*) AS lines
FROM descriptor_tree WHERE tree_number IS NOT NULL
