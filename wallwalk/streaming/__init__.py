"""Structured Streaming versions of the batch jobs. Each produces the same rows as its batch version for the same input."""
