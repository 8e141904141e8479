"""Table storage: locations, overwrites, compaction and registration."""
