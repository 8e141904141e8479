"""Read-only reports. Those that take scored windows or features also run on the gold tables."""
