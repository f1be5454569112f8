"""Structured Streaming variants of the trip intake and its aggregates."""
