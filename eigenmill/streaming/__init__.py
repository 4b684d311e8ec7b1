"""Structured Streaming: scoring incoming rows with fitted models and incrementally updating stored tables."""
