"""Structured Streaming jobs: append to checkpointed tables, the
de-identification stream, bounded incremental loads and live counts."""
