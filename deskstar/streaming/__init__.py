"""Structured Streaming jobs: event-time window aggregates, topic-to-lake drains and bronze landing."""
