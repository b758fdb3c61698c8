"""Operators that turn a crawl into training data: archives, extraction, filtering, deduplication, mixing, sharding and encoding."""
