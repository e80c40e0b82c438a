"""Structured Streaming jobs: draining topics, offset ranges, running counts,
de-duplication, archiving, payload decoding, event-log summaries and query groups."""
