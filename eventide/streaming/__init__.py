"""Structured Streaming jobs: decode-and-land ingest, running aggregates with
checkpointed state, live previews, fan-out and keyed merges."""
