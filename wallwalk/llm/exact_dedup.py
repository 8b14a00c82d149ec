"""Exact deduplication using Grace hash partitioning.

Records are spilled to files in the shared folder and partitioned into buckets by a hash of their text. A bucket that
fits the memory budget is deduplicated with an open-addressing hash table that compares full texts, so hashes only
route records and never determine equality. Oversized buckets are spilled and repartitioned with a new hash.

Rehashing cannot fix skew caused by many copies of one text, so records are also deduplicated with the same hash table
before every spill. One record per group, the *leader*, keeps its text. The others, its *followers*, drop their text
and reference the leader, and are joined to its result at the end.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wallwalk.llm.frames import (
    with_join_hint,
    saved,
    get_shuffle_partitions,
    utf8_bytes,
)

BUCKET_BYTES = 32 * 2**20

_RECORD_OVERHEAD_BYTES = 128
# Never split a bucket with this many records or fewer, or copies of an over-budget text would be repartitioned forever.
_MAX_UNSPLIT_RECORDS = 4
_DEDUP_RESULT_COLUMNS = ["ref", "leader", "doc_id", "keep_id", "copies", "text_sha256"]


def exact_duplicate_groups(
    docs_df: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row, keeping the largest id per text.

    Only ``doc_id`` and the full, unnormalized ``text`` are read. Null text is treated as empty, and null ids rank
    lowest. Duplicate rows are counted separately, and exactly one row per group is kept even if several share the
    largest id. Empty input gives empty output.
    """
    records = docs_df.select(
        F.col("doc_id").cast("long"),
        utf8_bytes("text").alias("content"),
        F.sha2(utf8_bytes("text"), 256).alias("text_sha256"),
    )
    results_df = None
    for bucketed_df, followers_df in reversed(
        _partition_into_buckets(_deduplicate_batches(records), bucket_bytes)
    ):
        deduped_df = _deduplicate_buckets(bucketed_df, _DEDUP_RESULT_COLUMNS)
        leaders_df = saved(
            deduped_df if results_df is None else deduped_df.unionByName(results_df),
            "dedup-verdicts",
        )
        lookup_df = leaders_df.select(F.col("ref").alias("leader"), "keep_id", "copies")
        results_df = leaders_df.unionByName(
            followers_df.drop("keep_id", "copies")
            .join(lookup_df, "leader")
            .select(*_DEDUP_RESULT_COLUMNS)
        )
    return results_df.selectExpr(
        "doc_id",
        "keep_id",
        "copies AS group_size",
        "ref = leader AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicate_groups`, preserving all columns regardless of their names."""
    aliases = [f"c{position}" for position in range(len(docs_df.columns))]
    id_col, text_col = (
        aliases[docs_df.columns.index(name)] for name in ("doc_id", "text")
    )
    # Carry the text only once, in the content column. Its field in the row struct just records whether it was null.
    row_struct = F.struct(
        *(
            F.isnotnull(alias).alias(alias) if alias == text_col else alias
            for alias in aliases
        )
    )
    records = docs_df.toDF(*aliases).select(
        F.col(id_col).cast("long").alias("doc_id"),
        utf8_bytes(text_col).alias("content"),
        row_struct.alias("row"),
    )
    unique_df = None
    for bucketed_df, _ in _partition_into_buckets(
        _deduplicate_batches(records), bucket_bytes
    ):
        deduped_df = _deduplicate_buckets(
            bucketed_df, ["ref", "leader", "content", "row"]
        ).filter("ref = leader")
        unique_df = deduped_df if unique_df is None else unique_df.union(deduped_df)
    restored_df = unique_df.select("content", "row.*").withColumn(
        text_col, F.when(F.col(text_col), F.col("content").cast("string"))
    )
    return restored_df.select(*aliases).toDF(*docs_df.columns)


def find_first_occurrences(
    contents: Sequence[bytes], hashes: Sequence[int]
) -> np.ndarray:
    """Return the index of each value's first occurrence, using open addressing with linear probing."""
    mask = (2 << len(contents).bit_length()) - 1
    slots = [-1] * (mask + 1)
    first_indices = np.arange(len(contents))
    for index, (content, hash_code) in enumerate(zip(contents, hashes)):
        slot = hash_code & mask
        while (stored_index := slots[slot]) >= 0 and (
            hashes[stored_index] != hash_code or contents[stored_index] != content
        ):
            slot = (slot + 1) & mask
        if stored_index < 0:
            slots[slot] = index
        else:
            first_indices[index] = stored_index
    return first_indices


def _deduplicate_records(records: pa.Table) -> pa.Table:
    """Annotate each record with its group's leader, largest id and copy count. Only leaders keep their content."""
    contents = records["content"].to_pylist()
    group_ids = find_first_occurrences(contents, list(map(xxh3_64_intdigest, contents)))
    sort_order = pc.sort_indices(
        records, [("doc_id", "descending"), ("ref", "ascending")]
    ).to_numpy()
    unique_group_ids, first_positions = np.unique(
        group_ids[sort_order], return_index=True
    )
    leader_indices = sort_order[first_positions][
        unique_group_ids.searchsorted(group_ids)
    ]
    group_sizes = np.zeros(len(group_ids), np.int64)
    np.add.at(group_sizes, group_ids, records["copies"].to_numpy())
    updated_columns = {
        "leader": records["ref"].take(leader_indices),
        "keep_id": records["doc_id"].take(leader_indices),
        "copies": group_sizes[group_ids],
        "content": pc.if_else(
            leader_indices == np.arange(len(group_ids)), records["content"], b""
        ),
    }
    return pa.table(
        {
            name: updated_columns.get(name, records[name])
            for name in records.column_names
        }
    )


def _deduplicate_batches(records: DataFrame) -> DataFrame:
    """Assign each record a unique id and deduplicate map-side within each Arrow batch, before any shuffle."""

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _deduplicate_records(pa.Table.from_batches([batch])).to_batches()

    indexed_df = records.select(
        "*",
        F.monotonically_increasing_id().alias("ref"),
        F.lit(None).cast("long").alias("leader"),
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("copies"),
        (F.octet_length("content").cast("long") + _RECORD_OVERHEAD_BYTES).alias(
            "bytes"
        ),
    )
    return indexed_df.mapInArrow(deduplicate_partition, indexed_df.schema.toNullable())


def _partition_into_buckets(
    records: DataFrame, bucket_bytes: int, depth: int = 0
) -> list[tuple[DataFrame, DataFrame]]:
    """Spill and recursively bucket the records. Return ``(leaders in buckets within budget, followers)`` per depth."""
    spilled_df = saved(
        records.withColumn("hash", F.xxhash64(F.lit(depth), "content")), "dedup-spill"
    )
    leaders_df = spilled_df.filter("ref = leader")
    followers_df = spilled_df.filter("ref != leader")
    total_bytes = leaders_df.agg(F.sum("bytes")).first()[0] or 0
    n_buckets = max(
        4 * get_shuffle_partitions(records.sparkSession),
        4 * total_bytes // bucket_bytes,
    )
    leaders_df = leaders_df.withColumn("bucket", F.pmod("hash", F.lit(n_buckets)))

    n_splits = F.ceil(
        F.least(F.sum("bytes") / bucket_bytes, F.count("*") / _MAX_UNSPLIT_RECORDS)
    )
    oversized_buckets_df = saved(
        leaders_df.groupBy("bucket").agg(n_splits.alias("pieces")).filter("pieces > 1"),
        "dedup-overflow",
    )
    if oversized_buckets_df.isEmpty():
        return [(leaders_df, followers_df)]
    oversized_buckets_df = with_join_hint(oversized_buckets_df)
    salted_df = leaders_df.join(oversized_buckets_df, "bucket").withColumn(
        "piece", F.pmod(F.xxhash64("ref", "hash"), "pieces")
    )
    columns = records.columns
    overflow_df = salted_df.groupBy("bucket", "piece").applyInArrow(
        lambda table: _deduplicate_records(table).select(columns), records.schema
    )
    within_budget_df = leaders_df.join(oversized_buckets_df, "bucket", "left_anti")
    return [
        (within_budget_df, followers_df),
        *_partition_into_buckets(overflow_df, bucket_bytes, depth + 1),
    ]


def _deduplicate_buckets(bucketed_df: DataFrame, columns: list[str]) -> DataFrame:
    schema = bucketed_df.select(*columns).schema
    return bucketed_df.groupBy("bucket").applyInArrow(
        lambda table: _deduplicate_records(table).select(columns), schema
    )
