"""Blocking keys built from each text's rarest shingles (prefix filtering).

A match must contain most of a set's shingles, so it contains at least one from any large enough subset. Using the
rarest shingles as that subset avoids pairing texts that merely quote the same passage.

Document frequencies are exact. Texts are hash-partitioned into blocks, each block's shingle counts are summed by hash
range, and the totals are returned to the block. Even the most frequent shingle is therefore shuffled once per block.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wallwalk.llm.frames import get_shuffle_partitions
from wallwalk.llm.shingles import BAND_BITS, Similarity, shingle_set

_BLOCK_BYTES = 2**24


def rare_shingle_keys(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Map ``(doc_id, text)`` to ``(doc_id, key)``. Any two matching texts share a key; unmatchable texts get none."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(
        get_shuffle_partitions(texts.sparkSession), total_bytes // _BLOCK_BYTES
    )

    def group_by_block() -> GroupedData:
        """Group texts by block with fresh column references, since the two sides of a cogroup must not share any."""
        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
        return (
            texts.toDF("doc_id", "text").withColumn("block", block_id).groupBy("block")
        )

    counts = group_by_block().applyInArrow(
        lambda block: _count_block_shingles(block, similarity, n_blocks),
        "block long, range long, shingles array<long>, counts array<long>",
    )
    totals = counts.groupBy("range").applyInArrow(
        _sum_range_counts, "block long, range long, counts array<long>"
    )
    cogrouped = group_by_block().cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, totals: _compute_block_keys(block, totals, similarity),
        "doc_id long, key long",
    )


def _build_shingle_sets(block: pa.Table, similarity: Similarity) -> list[np.ndarray]:
    return [
        shingle_set(text, similarity.shingle_words)
        for text in block["text"].to_pylist()
    ]


def _count_block_shingles(
    block: pa.Table, similarity: Similarity, n_ranges: int
) -> pa.Table:
    """Return the block's sorted distinct shingles and their document frequencies, with one row per hash range."""
    shingles, counts = np.unique(
        np.concatenate(_build_shingle_sets(block, similarity)), return_counts=True
    )
    ranges, starts = np.unique(
        ((shingles >> 32) * n_ranges >> 32).view(np.int64), return_index=True
    )
    split_by_range = partial(pa.ListArray.from_arrays, np.append(starts, len(shingles)))
    list_columns = {
        "shingles": split_by_range(shingles.view(np.int64)),
        "counts": split_by_range(counts),
    }
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(ranges)),
            "range": ranges,
            **list_columns,
        }
    )


def _sum_range_counts(asked: pa.Table) -> pa.Table:
    """Replace each block's shingle counts with the totals across all blocks."""
    counts = asked["counts"].combine_chunks()
    _, inverse = np.unique(
        pc.list_flatten(asked["shingles"]).to_numpy(), return_inverse=True
    )
    totals = np.bincount(inverse, counts.flatten().to_numpy()).astype(np.int64)[inverse]
    offsets = pc.subtract(counts.offsets, counts.offsets[0])
    return asked.select(["block", "range"]).append_column(
        "counts", pa.ListArray.from_arrays(offsets, totals)
    )


def _compute_block_keys(
    block: pa.Table, range_totals: pa.Table, similarity: Similarity
) -> pa.Table:
    shingle_sets = _build_shingle_sets(block, similarity)
    distinct_shingles = np.unique(np.concatenate(shingle_sets))
    totals = pc.list_flatten(range_totals.sort_by("range")["counts"]).to_numpy()
    keys = []
    for shingles in shingle_sets:
        doc_freqs = totals[distinct_shingles.searchsorted(shingles)]
        rarest = doc_freqs.argsort(kind="stable")[
            : len(shingles) - similarity.min_common(len(shingles)) + 1
        ]
        shared = shingles[rarest[doc_freqs[rarest] > 1]]
        bands = np.array(similarity.bands(len(shingles)), np.uint64)
        keys.append((shared[:, None] << BAND_BITS | bands).ravel().view(np.int64))
    return pa.table(
        {
            "doc_id": block["doc_id"].to_numpy().repeat(list(map(len, keys))),
            "key": np.concatenate(keys),
        }
    )
