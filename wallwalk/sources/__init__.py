"""Readers and writers for fleet tables, CSV logs, console captures and stored job results."""
