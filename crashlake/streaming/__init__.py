"""Incremental jobs with Structured Streaming: file-by-file bronze ingest and serving
datasets kept up to date while raw records arrive."""
