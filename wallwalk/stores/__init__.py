"""Persistent tables that are updated incrementally, batch by batch.

Each batch is committed atomically as one version, so an interrupted job leaves no visible changes and is safe to rerun.
"""
