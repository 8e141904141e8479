"""Statistical estimators: filters, per-flight fits and trained models."""
