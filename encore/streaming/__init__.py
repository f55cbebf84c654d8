"""Structured Streaming versions of the loads and of the latest-wins tables."""
