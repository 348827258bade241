SELECT pmid, descriptor, major_topic, tree_number FROM annotations
