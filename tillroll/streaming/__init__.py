"""Structured Streaming ingest and live KPIs."""
