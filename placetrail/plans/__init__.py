"""Whole jobs: full rebuilds, incremental merges and backfills of the marts."""
