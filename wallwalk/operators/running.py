"""Skew-tolerant running aggregates: like ``Window.partitionBy("run_id")``, without putting a whole run in one task.

Each aggregate is computed with a window within a slice, then merged with the carry from the preceding slices. The
rows are shuffled once. Only one pre-aggregated summary row per slice is shuffled by run.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wallwalk.operators.slices import (
    RUN_ORDER,
    SLICE_COLUMN,
    Order,
    is_first_copy,
    slice_and_deduplicate,
)


@dataclass(frozen=True)
class RunningAggregate:
    """An associative, cumulative aggregate of ``value``. Null values are skipped.

    ``fold`` aggregates ordered values. ``summarize`` aggregates a slice's unordered values, given the position of
    each. ``merge`` combines the result within a slice with the carry from the preceding slices.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool = True
    backward: bool = False
    counts_repeats: bool = False


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _null_safe_add(a: Column, b: Column) -> Column:
    return F.zeroifnull(a) + F.zeroifnull(b)


def _sum_of_all_rows(value: Column, _: Column) -> Column:
    return F.sum(value)


def latest(value: Column) -> RunningAggregate:
    """The last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(value, _last_non_null, F.max_by, F.coalesce)


def previous(value: Column) -> RunningAggregate:
    """The last non-null value before the current row."""
    return replace(latest(value), inclusive=False)


def upcoming(value: Column) -> RunningAggregate:
    """The first non-null value at or after the current row (backward fill)."""
    return RunningAggregate(value, _last_non_null, F.min_by, F.coalesce, backward=True)


def running_count(flag: Column) -> RunningAggregate:
    """The number of flagged records up to and including the current row."""
    return RunningAggregate(
        F.when(flag, 1),
        F.sum,
        lambda _, position: F.count_distinct(position),
        _null_safe_add,
        counts_repeats=True,
    )


def running_sum(value: Column, backward: bool = False) -> RunningAggregate:
    """The sum up to and including the current row, or 0 if all values are null. Deduplicate the input first."""
    return RunningAggregate(
        value,
        F.sum,
        _sum_of_all_rows,
        _null_safe_add,
        backward=backward,
        counts_repeats=True,
    )


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(
        value, F.max, lambda values, _: F.max(values), F.greatest, inclusive=inclusive
    )


def running_min(
    value: Column, backward: bool = False, inclusive: bool = True
) -> RunningAggregate:
    return RunningAggregate(
        value,
        F.min,
        lambda values, _: F.min(values),
        F.least,
        inclusive=inclusive,
        backward=backward,
    )


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order: Order = RUN_ORDER,
    drop_repeats: bool = False,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add or replace a column for each named running aggregate. ``drop_repeats`` also deduplicates the records.

    ``df`` is read twice, for the rows and for the slice summaries. If that is expensive, apply ``order.gathered``
    first, or pass an ``outline`` to summarize instead: any cheaper DataFrame with the same values and at least one
    row in each slice.
    """
    if drop_repeats and any(
        agg.summarize is _sum_of_all_rows for agg in aggregates.values()
    ):
        raise ValueError(
            "repeats must be dropped before a running sum, not along with it"
        )
    windows = {
        backward: order.within_slice(backward)
        for backward in {agg.backward for agg in aggregates.values()}
    }
    window_cols = {
        name: agg.fold(agg.value).over(
            _cumulative_window(windows[agg.backward], agg.inclusive)
        )
        for name, agg in aggregates.items()
    }
    if not drop_repeats:
        partial_df = order.sliced(df).withColumns(window_cols)
    elif any(agg.counts_repeats for agg in aggregates.values()):
        partial_df = slice_and_deduplicate(df, order).withColumns(window_cols)
    else:
        partial_df = (
            order.sliced(df)
            .withColumns({**window_cols, "_first": is_first_copy(order)})
            .filter("_first")
        )
    carry_df = _compute_slice_carry(
        df if outline is None else outline, order.slice_number(df), aggregates, order
    )
    return (
        partial_df.join(carry_df, [*order.keys, SLICE_COLUMN], "left")
        .withColumns(
            {
                name: agg.merge(F.col(name), F.col(_carry_column_name(name)))
                for name, agg in aggregates.items()
            }
        )
        .selectExpr(
            *(f"`{name}`" for name in dict.fromkeys([*df.columns, *aggregates]))
        )
    )


def _cumulative_window(window: WindowSpec, inclusive: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _compute_slice_carry(
    df: DataFrame,
    slice_number: Column,
    aggregates: Mapping[str, RunningAggregate],
    order: Order,
) -> DataFrame:
    """Compute each slice's carry: the aggregate of the preceding slices. A single-slice run produces no row."""
    position = F.struct(*order.position)
    summary_cols, carry_cols = [], []
    for name, agg in aggregates.items():
        window = Window.partitionBy(*order.keys).orderBy(
            F.desc(SLICE_COLUMN) if agg.backward else F.asc(SLICE_COLUMN)
        )
        summary_cols.append(
            agg.summarize(agg.value, F.when(agg.value.isNotNull(), position)).alias(
                name
            )
        )
        carry_cols.append(
            agg.fold(F.col(name))
            .over(_cumulative_window(window, inclusive=False))
            .alias(_carry_column_name(name))
        )
    return (
        df.groupBy(*order.keys, slice_number.alias(SLICE_COLUMN))
        .agg(*summary_cols)
        .select(*order.keys, SLICE_COLUMN, *carry_cols)
        .filter(
            " OR ".join(
                f"{_carry_column_name(name)} IS NOT NULL" for name in aggregates
            )
        )
    )
