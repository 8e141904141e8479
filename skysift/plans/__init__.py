"""Idempotent multi-step jobs that write tables."""
