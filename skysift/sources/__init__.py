"""Batch and streaming sources, and decoders that parse their payloads into samples."""
