"""Incremental jobs: file ingest into the raw table and the clean-table update,
both Structured Streaming queries drained with ``availableNow`` triggers."""
