"""Bin packing of pieces into as few fixed-length sequences as possible, using exact fills and then best fit.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram, whose size depends on
the sequence length and not on the corpus. In descending order of length, each piece's remaining gap is looked up among
the sums of one, two and three available lengths, and an exact fill is repeated as often as the counts allow.
Pieces with no exact complement are placed by best fit. Each piece is then joined to the plan on its row number
among the pieces of the same length.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.llm.frames import add_salted_row_number, saved, unique_column_name

_MAX_PARTS = 3
_PLACEMENT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "offset",
)


class PackingPattern(NamedTuple):
    """An ordered list of piece lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    n_sequences: int


class SubsetSumIndex:
    """Tracks the available lengths, with direct-address tables of the sums of up to three of them."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = Counter(counts)
        # _ways[k, s] is the number of ordered choices of k available lengths that sum to s.
        self._ways = np.zeros((_MAX_PARTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = self._ways[1, list(counts)] = 1
        for n_parts in range(2, _MAX_PARTS + 1):
            self._ways[n_parts] = np.convolve(self._ways[n_parts - 1], self._ways[1])[
                : capacity + 1
            ]

    def take(self, lengths: tuple[int, ...], repeats: int) -> None:
        for length, n in Counter(lengths).items():
            self.counts[length] -= n * repeats
            if not self.counts[length]:
                self._forget(length)

    def complement(self, gap: int, selected: tuple[int, ...]) -> tuple[int, ...] | None:
        """Return the fewest, most balanced lengths that sum to ``gap`` and remain available after ``selected``."""
        used = Counter(selected)
        for n_parts in range(_MAX_PARTS + 1):
            for lengths in self._combinations(gap, n_parts, gap):
                if all(
                    lengths.count(length) + used[length] <= self.counts[length]
                    for length in lengths
                ):
                    return lengths
        return None

    def longest_spare(self, upper_bound: int, selected: tuple[int, ...]) -> int | None:
        used = Counter(selected)
        lengths = map(int, np.flatnonzero(self._ways[1, :upper_bound])[::-1])
        return next(
            (length for length in lengths if used[length] < self.counts[length]), None
        )

    def _combinations(
        self, total: int, n_parts: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        if not self._ways[n_parts, total]:
            return
        if not n_parts:
            yield ()
            return
        heads = np.arange(-(-total // n_parts), min(total, max_length) + 1)
        for head in map(
            int,
            heads[
                (self._ways[1, heads] > 0)
                & (self._ways[n_parts - 1, total - heads] > 0)
            ],
        ):
            for tail in self._combinations(total - head, n_parts - 1, head):
                yield head, *tail

    def _forget(self, length: int) -> None:
        """Remove the combinations that use this length once, twice or three times from the sum tables."""
        width = self._ways.shape[1]
        for n_parts in range(1, _MAX_PARTS + 1):
            for n_uses in range(1, min(n_parts, (width - 1) // length) + 1):
                ways_without = self._ways[n_parts - n_uses, : width - n_uses * length]
                self._ways[n_parts, n_uses * length :] -= (
                    math.comb(n_parts, n_uses) * ways_without
                )


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use each length exactly as many times as given in ``counts``."""
    index = SubsetSumIndex(counts, capacity)
    patterns = []
    residual = {}
    for longest in sorted(counts, reverse=True):
        while index.counts[longest]:
            lengths = _find_exact_fill(index, longest, capacity)
            if lengths is None:
                residual[longest] = index.counts[longest]
                index.take((longest,), residual[longest])
            else:
                repeats = min(
                    index.counts[length] // n for length, n in Counter(lengths).items()
                )
                patterns.append(PackingPattern(lengths, repeats))
                index.take(lengths, repeats)
    return patterns + best_fit(residual, capacity)


def _find_exact_fill(
    index: SubsetSumIndex, longest: int, capacity: int
) -> tuple[int, ...] | None:
    """Find lengths that fill a sequence exactly, adding the longest that fits until up to three can close the gap."""
    selected = (longest,) * max(
        min(capacity // longest - _MAX_PARTS, index.counts[longest]), 1
    )
    while (complement := index.complement(capacity - sum(selected), selected)) is None:
        next_length = index.longest_spare(capacity - sum(selected), selected)
        if next_length is None:
            return None
        selected += (next_length,)
    return selected + complement


def best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack by best-fit decreasing, batching identical sequences. Each piece goes where it leaves the least space."""
    bins: list[tuple[int, tuple[int, ...], int]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(bins, (length,))
            free_space, lengths, n_sequences = (
                bins.pop(best_idx)
                if best_idx < len(bins)
                else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            remaining -= n_filled * per_sequence
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if lengths and n_filled < n_sequences:
                insort(bins, (free_space, lengths, n_sequences - n_filled))
    return [PackingPattern(lengths, n_sequences) for _, lengths, n_sequences in bins]


def _build_placement_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, holding the range of piece row numbers assigned to it."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_number = assigned_counts[length]
            assigned_counts[length] += per_sequence * n_sequences
            rows.append(
                (
                    length,
                    first_number,
                    assigned_counts[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        _PLACEMENT_COLUMNS,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces ``(doc_id, piece, length, ...)``, replacing columns of those names.

    Sequences are numbered from 0, and their pieces are contiguous. Ties between equal lengths are broken by a hash
    of ``doc_id`` and ``piece``, which may be null, and each duplicate row gets its own position. A length that is
    null or not between 1 and ``capacity`` raises ``ValueError``. Empty input returns an empty result.
    """
    pieces = saved(pieces, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    row_num_col = unique_column_name(pieces, "_number")
    placement_col = unique_column_name(pieces, "_place")
    # Every pattern exhausts a length or uses at least half of its pieces, so the plan does not grow with the corpus.
    placements_df = pieces.sparkSession.createDataFrame(
        _build_placement_table(plan_patterns(counts, capacity))
    )
    placement = F.col(placement_col)
    position = F.col(row_num_col) - placement["first_number"]
    joined_df = add_salted_row_number(
        pieces, "length", ["doc_id", "piece"], row_num_col
    ).join(
        F.broadcast(
            placements_df.select(F.struct(*_PLACEMENT_COLUMNS).alias(placement_col))
        ),
        (F.col("length") == placement["length"])
        & (position >= 0)
        & (F.col(row_num_col) < placement["end_number"]),
    )
    output_columns = {
        "sequence_id": placement["first_sequence"]
        + F.call_function("div", position, placement["per_sequence"]),
        "offset": placement["offset"]
        + position % placement["per_sequence"] * placement["length"],
    }
    return joined_df.withColumns(output_columns).drop(row_num_col, placement_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, doc_ids, offsets)`` with the pieces' concatenated ``ids`` and start offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
