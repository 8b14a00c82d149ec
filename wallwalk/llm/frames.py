"""DataFrame utilities shared by the corpus operators."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wallwalk.session import new_scratch_path

MAX_BROADCAST_ROWS = 1_000_000

T = TypeVar("T")
Store = Callable[[DataFrame], DataFrame]


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory, so it survives executor loss."""
    return _materialize_parquet(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like :func:`saved` that writes to a new temporary directory, which is deleted on exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    table_ids = itertools.count()
    try:
        yield lambda df: _materialize_parquet(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def with_join_hint(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to the right side of a join if it has at most ``MAX_BROADCAST_ROWS`` rows.

    ``table`` should be materialized and have only a few fixed-width columns. Larger tables use a shuffle join,
    where adaptive query execution handles skewed keys.
    """
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def add_salted_row_number(
    table: DataFrame, key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each non-null ``key``, in a deterministic pseudo-random order.

    To avoid skew, rows are salted with a hash of ``id_cols`` and numbered within each salt bucket, so only a key's
    bucket counts go through a single task. ``table`` is read twice and should be materialized.
    """
    salt_col = unique_column_name(table, "_lane")
    offset_col = unique_column_name(table, "_first")
    row_hash = F.xxhash64(*id_cols)
    salted = table.withColumn(
        salt_col, F.pmod(row_hash, F.lit(get_shuffle_partitions(table.sparkSession)))
    )
    counts = salted.groupBy(key, salt_col).agg(F.count("*").alias(offset_col))
    offsets = counts.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(key).orderBy(salt_col))
        - F.col(offset_col),
    )
    bucket_rank = F.row_number().over(
        Window.partitionBy(key, salt_col).orderBy(row_hash, *id_cols)
    )
    numbered = salted.join(offsets, [key, salt_col]).withColumn(
        output_col, F.col(offset_col) + bucket_rank - 1
    )
    return numbered.drop(salt_col, offset_col)


def cache_per_worker(
    spark: SparkSession, build: Callable[..., T], *data: object
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily computes ``build(*data)`` once per Python worker.

    ``data`` is broadcast, so it must be of bounded size, such as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(*state["data"])
        return state["built"]

    return get_or_build
