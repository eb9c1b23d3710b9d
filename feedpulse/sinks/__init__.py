"""Table sinks with idempotent writes."""
