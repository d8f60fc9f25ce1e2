"""Silver layer: clean raw rows and deduplicate them to one record per government body and month."""
