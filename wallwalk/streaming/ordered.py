"""Stateful, in-order processing of each run in a stream.

Records arrive out of order and may be duplicated. They are buffered in the state store until no earlier record can
arrive, which is about a minute of data, and are then deduplicated and passed to a tracker in order. A tracker
implements only the order-dependent part of a job. Its state is small and persists while a run is idle.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from wallwalk.functions.clock import seconds_to_micros
from wallwalk.operators.slices import INT64_MIN
from wallwalk.session import task_count
from wallwalk.streaming.backlog import SpillableRecordBuffer
from wallwalk.streaming.feed import Feed

Columns = Iterable[np.ndarray]

RECORDS_PER_STEP = 20_000

_STATE_SCHEMA = "waiting binary, released_until_us bigint, last_made_us bigint"
_NUMPY_TYPES = {"bigint": "<i8", "double": "<f8", "boolean": "?"}

_RECORDS_PER_WATERMARK_HINT = 100
# Keys are hash-partitioned across tasks. With this many per task, almost every task receives at least one.
_WATERMARK_HINT_KEYS_PER_TASK = 10


@dataclass
class Tracker:
    """Base class for a job's per-run state. ``MEMORY`` declares the state store schema of its fields.

    If ``RESTATES`` is set, every call returns the complete result, so only the last call of a micro-batch is emitted.
    """

    MEMORY: ClassVar[str]
    OUTPUT: ClassVar[str]
    RESTATES: ClassVar[bool] = False

    def advance(self, records: np.ndarray, config: Any) -> Columns:
        """Process the next records and return the columns of ``OUTPUT``.

        ``records`` is never empty, and all records with the same timestamp are passed in the same call.
        """
        raise NotImplementedError


def apply_tracker(
    feed: Feed,
    condition: Column,
    fields: dict[str, Column],
    tracker_cls: type[Tracker],
    config: Any = None,
) -> DataFrame:
    """Apply one tracker per run to the records that match ``condition`` and return the output with its ``run_id``.

    Records contain ``seq``, ``t_us`` and ``fields``. Only double fields may be null, and nulls are read as NaN.
    """
    records_df = feed.on_time(condition).select(
        "run_id",
        "received_at",
        F.unix_micros("received_at").alias("received_us"),
        F.unix_micros("ts").alias("made_us"),
        "seq",
        "t_us",
        *(column.alias(name) for name, column in fields.items()),
    )
    column_types = dict(records_df.dtypes)
    record_dtype = np.dtype(
        [
            (name, _NUMPY_TYPES[column_types[name]])
            for name in ("made_us", "seq", "t_us", *fields)
        ]
    )
    output_schema = StructType.fromDDL(f"run_id bigint, {tracker_cls.OUTPUT}")
    tracker_schema = StructType.fromDDL(tracker_cls.MEMORY)
    updater = _RunStateUpdater(
        record_dtype,
        tracker_cls,
        config,
        tracker_schema.names,
        output_schema.names,
        feed.wait_ms,
        feed.intake.forget_after_s,
    )
    grouped_by_run = _with_watermark_hints(records_df).groupBy("run_id")
    return grouped_by_run.applyInPandasWithState(
        updater,
        output_schema,
        f"{_STATE_SCHEMA}, {tracker_cls.MEMORY}",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def _with_watermark_hints(records_df: DataFrame) -> DataFrame:
    """Add watermark hints: copies of sampled records that give each task the batch's latest arrival times up front.

    Without hints, each run may appear to be the latest and leave its last minute of records in state, which Spark later
    passes back to Python for thousands of runs at once. Hints have the lowest keys, so they are processed before any
    run. They are marked by a ``made_us`` of ``INT64_MIN`` and are never passed to a tracker.
    """
    num_hint_keys = _WATERMARK_HINT_KEYS_PER_TASK * task_count(records_df.sparkSession)
    bucket = F.pmod(
        F.xxhash64("run_id", "seq"), F.lit(num_hint_keys * _RECORDS_PER_WATERMARK_HINT)
    )
    record = F.struct("run_id", "made_us")
    hint = F.struct(
        (bucket + INT64_MIN).alias("run_id"), F.lit(INT64_MIN).alias("made_us")
    )
    copies = F.when(bucket < num_hint_keys, F.array(record, hint)).otherwise(
        F.array(record)
    )
    return records_df.select(
        F.inline(copies), *records_df.drop("run_id", "made_us").columns
    )


@dataclass
class _RunStateUpdater:
    """Handles a run's new records or its timeout, and advances its tracker as far as is safe.

    Spark's watermark lags by one micro-batch, but each arrival shows how far it will advance. Each task has its own
    copy of this object, which tracks that in ``next_watermark_us``, so most finished runs need no second call. A task
    processes its watermark hints and runs in key order, so a retried task emits the same rows.
    """

    layout: np.dtype
    tracker: type[Tracker]
    rule: Any
    remembered: list[str]
    emitted: list[str]
    wait_ms: int
    forget_after_s: float
    step: int = RECORDS_PER_STEP
    next_watermark_us: int = INT64_MIN

    def __call__(
        self, key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        pending, cutoff_us, last_event_us, *tracker_state = (
            state.get if state.exists else (b"", INT64_MIN, INT64_MIN)
        )
        tracker = self.tracker(**dict(zip(self.remembered, tracker_state)))
        watermark_us = state.getCurrentWatermarkMs() * 1000 or INT64_MIN
        cutoff_us = max(cutoff_us, watermark_us)
        with closing(
            SpillableRecordBuffer(np.frombuffer(pending, self.layout), self.step)
        ) as buffer:
            for pdf in filter(len, pdf_iter):
                chunk, received_us = (
                    np.empty(len(pdf), self.layout),
                    pdf["received_us"].to_numpy(),
                )
                for name in self.layout.names:
                    chunk[name] = pdf[name].to_numpy()
                is_record = chunk["made_us"] != INT64_MIN
                # Records behind the watermark are lagging, and the job quarantines them separately.
                buffer.add(
                    chunk[
                        is_record
                        & (chunk["made_us"] >= watermark_us)
                        & (received_us > watermark_us)
                    ]
                )
                last_event_us = max(last_event_us, int(chunk["made_us"].max()))
                cutoff_us = max(
                    cutoff_us, (int(received_us.max()) // 1000 - self.wait_ms) * 1000
                )

            self.next_watermark_us = max(self.next_watermark_us, cutoff_us)
            results = (
                list(tracker.advance(records, self.rule))
                for records in buffer.release(self.next_watermark_us)
            )
            for columns in deque(results, maxlen=1) if tracker.RESTATES else results:
                if columns and len(columns[0]):
                    columns = [np.full(len(columns[0]), key[0]), *columns]
                    yield pd.DataFrame(
                        dict(zip(self.emitted, columns, strict=True)), copy=False
                    )
            pending = buffer.held()

        if last_event_us == INT64_MIN:
            # This key has only watermark hints, so there is no run state to store.
            return
        tracker_state = (
            np.asarray(getattr(tracker, name)).tolist() for name in self.remembered
        )
        state.update((pending.tobytes(), cutoff_us, last_event_us, *tracker_state))
        if len(pending):
            state.setTimeoutTimestamp(max(1, int(pending["made_us"].min()) // 1000))
        elif math.isfinite(self.forget_after_s):
            expiry_us = last_event_us + seconds_to_micros(self.forget_after_s)
            if expiry_us < cutoff_us:
                state.remove()
            else:
                state.setTimeoutTimestamp(expiry_us // 1000)


def lookup_as_of(
    query_times: np.ndarray, times: np.ndarray, values: np.ndarray, default: Any
) -> np.ndarray:
    """Return the last of ``values`` at or before each query time, or ``default`` if there is none."""
    return np.concatenate([[default], values])[
        np.searchsorted(times, query_times, side="right")
    ]


def lag_values(values: np.ndarray, default: Any) -> np.ndarray:
    """Lag ``values`` by one position. The first element becomes ``default``, or keeps its value if that is ``None``."""
    return np.concatenate([values[:1] if default is None else [default], values])[
        : len(values)
    ]
