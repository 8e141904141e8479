"""Structured Streaming jobs. Each writes one lake table and has its own checkpoint."""
