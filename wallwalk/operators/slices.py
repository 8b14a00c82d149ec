"""Partitioning of ordered sequences into slices, so that no task has to process a whole run.

The data is skewed: a single run may account for a third of a table. Every ordered operator therefore works on slices
of a few minutes, reduces each slice to a small summary, and propagates only the summaries across the run. The slice
length is a tuning parameter like the number of shuffle partitions: results do not depend on it.
"""

import json
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wallwalk.functions.clock import seconds_to_micros
from wallwalk.session import compute_partition_count

SLICE_SECONDS_KEY = "spark.wallwalk.sliceSeconds"
DEFAULT_SLICE_SECONDS = 300

SLICE_COLUMN = "_slice"
_SPLITS_KEY = "slice_cuts"
_SPLITS_BY_RUN_SCHEMA = "map<string, struct<start: bigint, end: bigint, width: bigint, stuck: array<bigint>, block: bigint>>"

# Each stuck timestamp reserves _RANKS * _BLOCKS slice numbers: one per tie-breaker rank and block of records.
_RANKS, _BLOCKS = 8, 2**37
_MAX_AXIS_MAGNITUDE = 2**60

# BIGINT bounds, used as sentinels for rows that sort before or after every record.
INT64_MIN = -(2**63)
INT64_MAX = 2**63 - 1

# Takes a sorted table of complete groups and the offsets of the group boundaries.
GroupBatchFunc = Callable[[pa.Table, np.ndarray], pa.Table]


class SkewSplits(NamedTuple):
    """Extra split points for a skewed run: every ``width`` axis units from ``start`` to ``end``, and every ``block``
    sequence numbers within each timestamp at which the run's clock was ``stuck``."""

    start: int = 0
    end: int = 0
    width: int = 1
    stuck: tuple[int, ...] = ()
    block: int = 1


@dataclass(frozen=True)
class Order:
    """An ordering spec: sequences are partitioned by ``keys`` and sorted by the integer ``axis``, then by ``ties``.

    The axis must not be null, and rows with a null key are dropped. A slice spans ``width`` units of the axis, by
    default the session's slice length in microseconds. Negative positions map to slice 0, so it sorts first in any
    sequence. Runs with :class:`SkewSplits` in the axis column's metadata are split further, at intervals of at least
    ``least_width``. A stuck timestamp can be split if the tie-breakers are ``seq``, or a rank between -2 and 4
    followed by ``seq``. Slices are distributed over ``partitions`` tasks, by default as many as the session chooses.
    """

    keys: tuple[str, ...] = ("run_id",)
    axis: str = "t_us"
    ties: tuple[str, ...] = ("seq",)
    width: int | None = None
    least_width: int = 1
    partitions: int | None = None

    @property
    def position(self) -> tuple[str, ...]:
        return (self.axis, *self.ties)

    def sized_for(self, df: DataFrame) -> "Order":
        """Return a copy with the partition count scaled to ``df``, so more rows mean more tasks, not larger ones."""
        return replace(self, partitions=compute_partition_count(df))

    def with_cuts(
        self, df: DataFrame, splits_by_run: Mapping[int, SkewSplits]
    ) -> DataFrame:
        """Store per-run skew splits in the axis column's metadata for downstream operators to use."""
        return df.withMetadata(
            self.axis,
            {
                _SPLITS_KEY: json.dumps(
                    {
                        run_id: splits._asdict()
                        for run_id, splits in splits_by_run.items()
                    }
                )
            },
        )

    def slice_number(self, df: DataFrame) -> Column:
        """Return each row's slice number, which is non-decreasing within a sequence."""
        width = self.width or seconds_to_micros(
            float(
                df.sparkSession.conf.get(SLICE_SECONDS_KEY, str(DEFAULT_SLICE_SECONDS))
            )
        )
        base_slice = F.expr(f"greatest(`{self.axis}` div {width}, 0)")
        splits_json = df.schema[self.axis].metadata.get(_SPLITS_KEY)
        if not splits_json or "run_id" not in self.keys:
            return base_slice
        splits = F.from_json(F.lit(splits_json), _SPLITS_BY_RUN_SCHEMA)[
            F.col("run_id").cast("string")
        ]
        has_splits = F.expr(f"run_id IN ({', '.join(json.loads(splits_json))})")
        return base_slice + F.when(has_splits, self._cuts_passed(splits)).otherwise(0)

    def _cuts_passed(self, splits: Column) -> Column:
        axis = F.col(self.axis)
        start, end = (
            _clamp(splits[name], -_MAX_AXIS_MAGNITUDE, _MAX_AXIS_MAGNITUDE)
            for name in ("start", "end")
        )
        width = F.greatest(splits["width"], F.lit(self.least_width))
        slice_offset = F.call_function("div", _clamp(axis, start, end) - start, width)
        slice_offset += F.size(
            F.filter(splits["stuck"], lambda stuck_ts: stuck_ts < axis)
        ).cast("bigint") * (_RANKS * _BLOCKS)
        if self.ties[-1:] != ("seq",) or len(self.ties) > 2:
            return slice_offset
        rank = (
            F.col(self.ties[0]).cast("bigint") + 3 if len(self.ties) == 2 else F.lit(1)
        )
        block = _clamp(
            F.call_function("div", F.col("seq"), splits["block"]),
            -_BLOCKS // 2,
            _BLOCKS // 2 - 1,
        )
        return slice_offset + F.when(
            F.array_contains(splits["stuck"], axis), rank * _BLOCKS + block
        ).otherwise(0)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that each slice is in a single partition.

        Spark skips the shuffle when ``df`` comes from another operator over the same slices, and reuses the
        exchange across consumers that need the same columns.
        """
        keyed_df = df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in self.keys))
        num_partitions_arg = [self.partitions] if self.partitions else []
        return keyed_df.repartition(
            *num_partitions_arg, *self.keys, self.slice_number(df)
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by slice and add the slice number column."""
        return self.gathered(df).withColumn(SLICE_COLUMN, self.slice_number(df))

    def within_slice(self, backward: bool = False) -> WindowSpec:
        direction = F.desc if backward else F.asc
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *map(direction, self.position)
        )


RUN_ORDER = Order()


def _clamp(value: Column, low: Column | int, high: Column | int) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null sorts first, so it maps to ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def is_first_copy(order: Order = RUN_ORDER) -> Column:
    """True for the first occurrence of each record. Requires sliced rows, where duplicates are adjacent in sort order."""
    window = order.within_slice()
    matches_previous = (
        F.lag(name).over(window).eqNullSafe(F.col(name)) for name in order.position
    )
    return ~reduce(operator.and_, matches_previous)


def slice_and_deduplicate(df: DataFrame, order: Order = RUN_ORDER) -> DataFrame:
    """Slice and deduplicate ``df`` in a single shuffle."""
    return (
        order.sliced(df)
        .withColumn("_first", is_first_copy(order))
        .filter("_first")
        .drop("_first")
    )


def map_slices(
    df: DataFrame,
    func: GroupBatchFunc,
    schema: StructType | str,
    order: Order = RUN_ORDER,
) -> DataFrame:
    """Apply ``func`` to batches of complete slices, with each slice's rows sorted."""
    return _map_groups(
        order.sliced(df), [*order.keys, SLICE_COLUMN], order.position, func, schema
    )


def map_summaries(
    summaries: DataFrame,
    func: GroupBatchFunc,
    schema: StructType | str,
    order: Order = RUN_ORDER,
) -> DataFrame:
    """Apply ``func`` to batches of slice summaries, grouped by sequence and sorted by slice number."""
    return _map_groups(
        summaries.repartition(*order.keys), order.keys, [SLICE_COLUMN], func, schema
    )


def first_copy_mask(seqs: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each record, for deduplicating within :func:`map_slices`."""
    is_first = seqs != np.roll(seqs, 1)
    is_first[group_offsets[:-1]] = True
    return is_first


def _map_groups(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    func: GroupBatchFunc,
    schema: StructType | str,
) -> DataFrame:
    """Like ``applyInArrow``, but with one Python call per batch of groups, since most groups are tiny."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, keys):
            yield from func(table, _find_group_offsets(table, keys)).to_batches()

    return df.sortWithinPartitions(*keys, *sort_cols).mapInArrow(
        process_partition, schema
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Realign sorted batches on group boundaries, so that no group spans two tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = _find_group_offsets(batch, keys)[-2]
        if last_group_start or (
            buffered and any(buffered[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_group_offsets(
    rows: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    key_changed = np.zeros(rows.num_rows - 1, dtype=bool)
    for key in keys:
        values = np.asarray(rows[key])
        key_changed |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [rows.num_rows]])
