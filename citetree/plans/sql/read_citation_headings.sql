SELECT pmid, descriptor, major_topic FROM heading_rows
