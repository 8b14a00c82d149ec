"""Streaming jobs that merge every row into a store. They accept out-of-order input and never drop late data."""

from wallwalk.stores.records import RecordStore
from wallwalk.stores.status import StatusStore
from wallwalk.stores.uploads import UploadStore
from wallwalk.streaming.feed import Feed
from wallwalk.streaming.sinks import LiveJob, build_merge_job


def live_records(feed: Feed, out: str) -> LiveJob:
    """Ingest and deduplicate raw records. The result holds record counts by date, kind and verdict."""
    store = RecordStore(feed.spark, f"{out}/readings")
    return build_merge_job(feed.rows(), out, store.merge, store.daily_counts)


def live_status(feed: Feed, out: str) -> LiveJob:
    """Maintain each run's latest counters and wall distance."""
    store = StatusStore(feed.spark, f"{out}/status")
    return build_merge_job(feed.rows(), out, store.merge, store.status)


def live_uploads(feed: Feed, out: str) -> LiveJob:
    """Validate and load logs as they are uploaded. The result is the file ledger."""
    store = UploadStore(feed.spark, f"{out}/uploads")
    return build_merge_job(feed.rows(), out, store.merge, store.ledger)
