"""Structured Streaming jobs and an idempotent upsert sink for streaming aggregates."""
