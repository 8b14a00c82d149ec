"""An exact median for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.operators.running import running_sum, with_running_aggregates
from wallwalk.operators.slices import Order

_VALUES_PER_SLICE = 2**20


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the median of a non-negative integer column per group, averaging the middle two for an even count.

    Spark's built-in ``median`` holds all distinct values of a group in one task. Here they stay distributed: a
    value is a middle value if at most half of the rows are below it and at most half are above it. Each row is
    counted ``weight`` times.
    """
    # Wrap the keys in a struct so that null keys are treated like any other group.
    by_value = df.filter(F.isnotnull(value_col)).groupBy(
        F.struct(*keys).alias("_group"), value_col
    )
    counts = by_value.agg(F.sum(F.lit(weight)).alias("count"))
    cumulative_counts = with_running_aggregates(
        counts,
        {
            "_up_to": running_sum(F.col("count")),
            "_down_to": running_sum(F.col("count"), backward=True),
        },
        Order(keys=("_group",), axis=value_col, ties=(), width=_VALUES_PER_SLICE),
    )
    return (
        cumulative_counts.filter("abs(_up_to - _down_to) <= count")
        .groupBy("_group")
        .agg(F.avg(value_col).alias(output_col))
        .select("_group.*", output_col)
    )
