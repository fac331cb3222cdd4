"""Operators that turn crawled text into training data: deduplication, filtering, tokens and shards."""
