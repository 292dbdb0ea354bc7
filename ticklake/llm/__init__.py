"""Jobs that turn a crawled corpus into training data: extraction, filtering, deduplication, mixing and packing."""
