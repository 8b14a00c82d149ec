"""As-of joins, and time grids for resampling runs at a fixed interval."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.clock import seconds_to_micros
from wallwalk.functions.numeric import floor_div
from wallwalk.operators.running import latest, upcoming, with_running_aggregates
from wallwalk.operators.slices import RUN_ORDER, Order
from wallwalk.session import task_count

_TICKS_PER_BLOCK = 4096


def asof_join(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    order: Order = RUN_ORDER,
    forward: bool = False,
    drop_repeats: bool = False,
) -> DataFrame:
    """Join each left row to the ``columns`` of the last right row at or before it, with no limit on its age.

    With ``forward``, use the first right row at or after it. Unmatched rows get nulls. Right rows at the same
    position are ranked by the order's tie-breaker columns, which the left side needs only for ``drop_repeats``. The
    two sides are unioned into one ordered sequence, so the work is linear and no candidate pairs are generated.
    """
    tagged_left = left.withColumn("_side", F.lit(-1 if forward else 1))
    tagged_right = right.select(
        *order.keys,
        *order.position,
        F.lit(0).alias("_side"),
        F.struct(*columns).alias("_match")
    )
    fill_fn = upcoming if forward else latest
    axis_metadata = right.schema[order.axis].metadata | left.schema[order.axis].metadata
    merged = with_running_aggregates(
        tagged_left.unionByName(tagged_right, allowMissingColumns=True).withMetadata(
            order.axis, axis_metadata
        ),
        {"_match": fill_fn(F.col("_match"))},
        replace(order, ties=("_side", *order.ties)),
        drop_repeats,
    )
    return merged.filter("_side != 0").select(*left.columns, "_match.*")


def build_tick_grid(df: DataFrame, every_s: float) -> DataFrame:
    """Return ``run_id`` and ``t_us`` for every tick from 0 up to each run's last row.

    Ticks are generated in blocks that are repartitioned across the cluster first, so a run may be of any length.
    """
    step_us = seconds_to_micros(every_s)
    block_us = step_us * _TICKS_PER_BLOCK
    last_us = F.col("last_us")
    start_us = F.col("block") * block_us
    return (
        df.filter("t_us >= 0")
        .groupBy("run_id")
        .agg(F.max("t_us").alias("last_us"))
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), floor_div(last_us, block_us)))
        )
        .repartition(task_count(df.sparkSession), "run_id", "block")
        .select(
            "run_id",
            F.explode(
                F.sequence(
                    start_us, F.least(start_us + block_us - 1, last_us), F.lit(step_us)
                )
            ).alias("t_us"),
        )
    )
