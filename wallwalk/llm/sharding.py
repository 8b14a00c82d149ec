"""Partition a corpus into shards of near-equal byte size using a k-d tree over its metadata.

Each group of identical texts is a point, weighted by its bytes. A tree node represents a range of shards and is
split at the weighted median of the dimension with the widest spread. This clusters similar documents in the same
shard, so a reader filtering on language or size can skip most shards.

Medians are exact and computed without sorting: a histogram over the range containing the median narrows that range
to one bin, for all nodes of a level in the same pass.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wallwalk.llm.frames import add_salted_row_number, saved, scratch_tables, utf8_bytes
from wallwalk.operators.joins import join_facts

DIMENSIONS = ("lang", "source", "size")
TARGET_BYTES = 2**30
MAX_SHARDS = 2**20

# A coordinate stores the value in its high bits and a tie-breaking hash of the point in its low bits.
_VALUE_BITS, _TIE_BITS = 22, 40
_CELLS = 1024
# A shard boundary shifts by at most half the weight of the point that it would otherwise split.
_HEAVY_GROUP_SHARE = 0.05


class _MedianSearch(NamedTuple):
    """Search state: the node's median is between ``low`` and ``high``, with ``wanted`` bytes of that range below it."""

    node: int
    axis: int
    low: int
    high: int
    wanted: int


def assign_shards(
    docs: DataFrame,
    n_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    dimensions: Sequence[str] = DIMENSIONS,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Assign every row to a shard and return ``(doc_id, size, shard, slot, *carried)``.

    ``n_shards`` defaults to the number needed to meet ``target_bytes``. ``size`` is the UTF-8 byte length of the full
    text plus 1, so 1 for null or empty text. ``dimensions`` are columns of ``docs`` or this ``size``; nulls sort first.
    Identical texts go to the same shard, unless their total size exceeds both 5% of a shard and twice the largest
    document, in which case they may be split across shards. Slots are numbered from 0 in a deterministic pseudo-random
    order. Duplicate rows and rows without an id each get a slot. With fewer texts than shards, some shards stay empty.
    Empty input returns an empty result. Other columns of ``docs`` are not read.
    """
    sized_df = docs.select(
        "doc_id",
        "text",
        F.struct(F.lit(0).alias("_"), *carried).alias("carried"),
        *(
            F.col(name).alias(f"value_{axis}")
            for axis, name in enumerate(dimensions)
            if name != "size"
        ),
    ).withColumn("size", F.octet_length(utf8_bytes("text")).cast("long") + 1)
    values = [
        F.log("size") if name == "size" else _number(sized_df, f"value_{i}")
        for i, name in enumerate(dimensions)
    ]
    metadata_df = sized_df.select(
        "doc_id",
        "size",
        "carried",
        F.array(*values).alias("values"),
        F.xxhash64(utf8_bytes("text")).alias("group"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("identity", F.xxhash64("group", "doc_id"))
    with scratch_tables(docs.sparkSession, "sharding") as materialize:
        rows_df = materialize(metadata_df)
        bounds = (
            F.array(*(agg_fn(F.col("values")[i]) for i in range(len(values))))
            for agg_fn in (F.min, F.max)
        )
        total_bytes, max_doc_bytes, lows, highs = rows_df.agg(
            F.sum("size"), F.max("size"), *bounds
        ).first()
        if n_shards is None:
            n_shards = max(-(-(total_bytes or 0) // target_bytes), 1)
        if not 0 < n_shards <= MAX_SHARDS:
            raise ValueError(f"the number of shards must be between 1 and {MAX_SHARDS}")
        heavy_threshold = max(
            2 * (max_doc_bytes or 0), _HEAVY_GROUP_SHARE * (total_bytes or 0) / n_shards
        )
        points = materialize(_assign_points(rows_df, heavy_threshold, lows, highs))
        sharded_df = materialize(
            _assign_leaf_nodes(points, n_shards, len(values))
            .drop("point")
            .withColumnRenamed("node", "shard")
        )
        numbered_df = add_salted_row_number(sharded_df, "shard", ["identity"], "slot")
        return saved(
            numbered_df.select("doc_id", "size", "shard", "slot", "carried.*").drop(
                "_"
            ),
            "shards",
        )


def write_shards(docs: DataFrame, path: str, **options: object) -> None:
    """Write ``docs`` as Parquet to a new ``path``, partitioned by ``shard`` and sorted by ``slot``.

    Each document's columns are stored in a ``document`` struct. ``options`` are passed to :func:`assign_shards`.
    """
    sharded_df = assign_shards(
        docs, carried=[F.struct("*").alias("document")], **options
    )
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.select("shard", "slot", "document").write.partitionBy("shard").parquet(
        path
    )


def _number(docs: DataFrame, col_name: str) -> Column:
    """Encode a column as a finite double or null. Non-numeric values are hashed, since only their equality matters."""
    if isinstance(docs.schema[col_name].dataType, NumericType):
        return F.when(
            F.abs(F.col(col_name).cast("double")) < 1e300,
            F.col(col_name).cast("double"),
        )
    return F.when(F.isnotnull(col_name), F.hash(col_name).cast("double"))


def _disambiguate_duplicates(df: DataFrame) -> DataFrame:
    """Hash the row id into ``identity`` for duplicates only, so input partitioning does not affect the shards."""
    duplicates_df = df.groupBy("identity").count().filter("count > 1")
    identity = F.xxhash64("identity", F.when(F.isnotnull("count"), F.col("row")))
    return join_facts(df, duplicates_df, "identity", "left").withColumn(
        "identity", identity
    )


def _assign_points(
    df: DataFrame,
    heavy_threshold: float,
    lows: list[float | None],
    highs: list[float | None],
) -> DataFrame:
    """Assign each row its group's ``point``, or its own if the group is heavy, with all axes min-max scaled."""
    groups = df.groupBy("group").agg(
        F.sum("size").alias("group_bytes"), F.min("values").alias("group_values")
    )
    is_heavy = F.col("group_bytes") > heavy_threshold
    values = F.when(is_heavy, F.col("values")).otherwise(F.col("group_values"))
    tiebreaker = F.pmod(
        F.xxhash64("group", F.when(is_heavy, F.col("identity"))), F.lit(2**_TIE_BITS)
    )
    coordinates = []
    for axis, (low, high) in enumerate(zip(lows, highs)):
        scale = (2**_VALUE_BITS - 2) / (high - low) if low != high else 0
        quantized = F.coalesce(
            F.floor((values[axis] - F.lit(low)) * scale) + 1, F.lit(0)
        )
        coordinates.append(quantized * 2**_TIE_BITS + tiebreaker)
    point = F.array(*coordinates).alias("point")
    root = F.lit(0).alias("node")
    return join_facts(_disambiguate_duplicates(df), groups, "group").select(
        "doc_id", "identity", "size", "carried", point, root
    )


def _join_node_metadata(
    points: DataFrame, metadata: Sequence[dict], how: str = "inner"
) -> DataFrame:
    """Broadcast-join per-node metadata, which is small: at most one row for every two shards."""
    return points.join(
        F.broadcast(
            points.sparkSession.createDataFrame(pa.Table.from_pylist(metadata))
        ),
        "node",
        how,
    )


def _assign_leaf_nodes(points: DataFrame, n_shards: int, n_axes: int) -> DataFrame:
    """Move each point's ``node`` from the root down to its leaf shard. A node's id is the first shard in its range."""
    shard_counts = {0: n_shards}
    while shard_counts := {node: n for node, n in shard_counts.items() if n > 1}:
        searches = _init_median_searches(points, shard_counts, n_axes)
        if not searches:
            break
        splits = [
            s | {"right": s["node"] + shard_counts[s["node"]] // 2}
            for s in _find_splits(points, searches)
        ]
        child = F.when(
            F.get("point", "axis") >= F.col("cut"), F.col("right")
        ).otherwise(F.col("node"))
        points = (
            _join_node_metadata(points, splits, "left")
            .withColumn("node", child.cast("int"))
            .select(*points.columns)
        )
        shard_counts = {
            child: n
            for node, count in shard_counts.items()
            for child, n in (
                (node, count // 2),
                (node + count // 2, count - count // 2),
            )
        }
    return points


def _init_median_searches(
    points: DataFrame, shard_counts: dict[int, int], n_axes: int
) -> list[_MedianSearch]:
    bounds = (
        F.array(*(agg_fn(F.col("point")[axis]) for axis in range(n_axes)))
        for agg_fn in (F.min, F.max)
    )
    searches = []
    for node, total_bytes, lows, highs in (
        points.groupBy("node").agg(F.sum("size"), *bounds).collect()
    ):
        if n := shard_counts.get(node):
            widest = max(
                range(n_axes),
                key=lambda axis: (highs[axis] >> _TIE_BITS) - (lows[axis] >> _TIE_BITS),
            )
            searches.append(
                _MedianSearch(
                    node,
                    widest,
                    lows[widest],
                    highs[widest],
                    total_bytes * (n // 2) // n,
                )
            )
    return searches


def _find_splits(points: DataFrame, searches: list[_MedianSearch]) -> list[dict]:
    """Return each node's split axis and the first coordinate of its right child.

    The median point goes to the side that minimizes the imbalance.
    """
    splits = []
    while searches:
        pending = []
        for *fields, bin_bytes in _find_median_cells(points, searches).collect():
            search = _MedianSearch(*fields)
            if search.low < search.high:
                pending.append(search)
            else:
                goes_left = 2 * search.wanted >= bin_bytes
                splits.append(
                    {
                        "node": search.node,
                        "axis": search.axis,
                        "cut": search.low + goes_left,
                    }
                )
        searches = pending
    return splits


def _find_median_cells(points: DataFrame, searches: list[_MedianSearch]) -> DataFrame:
    """Narrow each search to the histogram bin containing the median, and include that bin's total bytes."""
    joined_df = _join_node_metadata(points, [search._asdict() for search in searches])
    in_range_df = joined_df.withColumn("at", F.get("point", "axis")).filter(
        "at BETWEEN low AND high"
    )
    bin_id = F.expr(f"(at - low) div ((high - low) div {_CELLS} + 1)")
    bins_df = in_range_df.groupBy("node", "axis", "wanted", bin_id).agg(
        F.min("at").alias("low"),
        F.max("at").alias("high"),
        F.sum("size").alias("bytes"),
    )
    bytes_below = F.sum("bytes").over(
        Window.partitionBy("node").orderBy("low")
    ) - F.col("bytes")
    narrowed_df = bins_df.withColumn("wanted", F.col("wanted") - bytes_below).filter(
        "wanted >= 0 AND wanted < bytes"
    )
    return narrowed_df.select(*_MedianSearch._fields, "bytes")
