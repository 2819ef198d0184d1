"""Structured Streaming jobs that keep the enriched table and marts current."""
