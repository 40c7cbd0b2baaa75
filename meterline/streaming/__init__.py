"""Structured Streaming ingestion of deliveries as their files arrive."""
