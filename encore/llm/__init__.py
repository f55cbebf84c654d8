"""Operators that prepare text for training language models: deduplication, filtering, scoring,
tokenising, packing, sharding and chat formatting."""
