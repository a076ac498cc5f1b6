"""Structured Streaming jobs: topic ingest into stored tables (append or field-wise
upsert) and running counters, all restartable from their checkpoints."""
