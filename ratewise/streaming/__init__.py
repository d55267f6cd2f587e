"""Structured Streaming jobs: ingest, deduplication, hourly activity, scoring
of active users, and keyed upserts. Each job takes a streaming DataFrame (or a
source path) plus output and checkpoint locations, and is safe to stop and
resume from its checkpoint."""
