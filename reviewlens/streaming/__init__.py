"""Structured Streaming jobs over landed payloads and arriving review files."""
