"""Input table readers and output tables that support idempotent writes."""
