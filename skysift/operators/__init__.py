"""Reusable DataFrame transforms for jobs, streams and reports."""
