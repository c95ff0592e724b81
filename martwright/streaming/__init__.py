"""Structured Streaming jobs: streamed raw ingestion and a running daily sales report."""
