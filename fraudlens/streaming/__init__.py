"""Structured Streaming queries: ingest, live scoring, alert delivery, label matching and live metrics."""
