"""Extraction of the sensor network's four discrete variables from telemetry rows.

The counters are cumulative, so an event is an increase since an earlier row. :func:`discretize_features` and its
helpers read that earlier value from a column, which lets the streaming jobs reuse them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.classes import bump_class, ir_class, wall_class
from wallwalk.operators.cleaning import clean_telemetry, is_clean
from wallwalk.operators.running import previous, with_running_aggregates
from wallwalk.operators.slices import RUN_ORDER, Order
from wallwalk.session import materialize

COUNTERS = ("bumps", "doors")


def with_previous_counters(telemetry: DataFrame, order: Order = RUN_ORDER) -> DataFrame:
    """Deduplicate rows and add ``previous_bumps`` and ``previous_doors``, the run's previous non-null values."""
    aggregates = {f"previous_{name}": previous(F.col(name)) for name in COUNTERS}
    return with_running_aggregates(telemetry, aggregates, order, drop_repeats=True)


def counter_increment(name: str) -> Column:
    """Return a counter's increase: 0 for its first value or a decrease, and null where the counter is null."""
    value = F.col(name)
    return F.when(
        value > F.col(f"previous_{name}"), value - F.col(f"previous_{name}")
    ).when(value.isNotNull(), 0)


def counter_increased(name: str) -> Column:
    return counter_increment(name) > 0


def discretize_features(df: DataFrame) -> DataFrame:
    """Add ``door``, ``bump_inc`` and the three categorical features. Each is null where it cannot be determined."""
    return df.withColumns(
        {"door": counter_increased("doors"), "bump_inc": counter_increment("bumps")}
    ).withColumns(
        {
            "bump_cat": bump_class(F.col("bump_inc")),
            "ir_cat": ir_class(F.col("ir")),
            "wall_cat": wall_class(F.col("distance")),
        }
    )


def extract_features(telemetry: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the training features. Cleaning runs first, so a counter increase across a dropped row is not lost."""
    return extract_evidence(clean_telemetry(telemetry), keep)


def extract_evidence(telemetry: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the discretized features and ``keep`` columns of every row, including rows that would fail cleaning."""
    return discretize_features(with_previous_counters(telemetry)).select(
        "run_id",
        "seq",
        "t_us",
        "door",
        "bump_inc",
        "bump_cat",
        "ir_cat",
        "wall_cat",
        *keep,
    )


def extract_evidence_and_features(
    telemetry: DataFrame, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to score and the training features, computed in one pass.

    They differ only in the counter baseline: scoring uses the last non-null values, training the last clean row.
    """
    aggregates = {f"previous_{name}": previous(F.col(name)) for name in COUNTERS}
    aggregates["clean_before"] = previous(F.when(is_clean(), F.struct(*COUNTERS)))
    evidence = discretize_features(
        with_running_aggregates(telemetry, aggregates, drop_repeats=True)
    )
    with_clean_baseline = evidence.withColumns(
        {f"previous_{name}": F.col("clean_before")[name] for name in COUNTERS}
    )
    training_features = F.struct(
        counter_increased("doors").alias("door"),
        bump_class(counter_increment("bumps")).alias("bump_cat"),
    )
    columns = "run_id", "seq", "t_us", "door", "bump_cat", "ir_cat", "wall_cat", *keep
    combined = materialize(
        with_clean_baseline.select(
            *columns, F.when(is_clean(), training_features).alias("learned")
        )
    )
    return combined.drop("learned"), combined.filter(F.isnotnull("learned")).select(
        "learned.*", "ir_cat", "wall_cat"
    )
