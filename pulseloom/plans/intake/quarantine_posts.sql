SELECT post_id, ingest_node, payload, reasons FROM checked_posts WHERE reasons <> ''
