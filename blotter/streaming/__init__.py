"""Structured Streaming jobs: incremental loads of staged files and live views of the arriving feed."""
