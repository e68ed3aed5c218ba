"""Structured Streaming: scoring the transaction stream with per-card state."""
