"""Structured Streaming jobs that keep current-state tables up to date."""
