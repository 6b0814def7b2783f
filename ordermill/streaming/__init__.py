"""Structured Streaming jobs that follow the drop zone as files land."""
