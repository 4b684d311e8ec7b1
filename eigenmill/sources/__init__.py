"""Readers for input tables, and persistence of results, models and checkpoints on shared storage."""
