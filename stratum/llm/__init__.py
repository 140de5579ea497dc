"""Jobs that turn crawled documents into training data: scoring, filtering, deduplication, packing."""
