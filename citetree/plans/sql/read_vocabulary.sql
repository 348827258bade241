SELECT line_no, descriptor, name, tree_number FROM descriptor_tree
WHERE descriptor IS NOT NULL OR name IS NOT NULL OR tree_number IS NOT NULL
