"""Structured Streaming jobs: incremental versions of the batch rollups and states."""
