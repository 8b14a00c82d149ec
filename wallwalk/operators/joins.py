"""Skew-tolerant lookup joins, for data where one hot key may hold a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_facts(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has a few rows per join key but may have any number of keys.

    Spark broadcasts ``lookup`` if it is under the broadcast threshold. Otherwise adaptive query execution splits
    skewed partitions, but only if both sides come directly from the join's own shuffle. A table that was just
    aggregated by the join key does not, so ``lookup`` is rebalanced first.
    """
    return df.join(
        lookup.hint("rebalance"), [keys] if isinstance(keys, str) else list(keys), how
    )
