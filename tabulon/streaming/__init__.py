"""Reports kept current as data streams in (Structured Streaming)."""
