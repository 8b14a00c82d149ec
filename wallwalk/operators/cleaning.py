"""Data quality filters that select the rows suitable for training."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.clock import seconds_to_micros
from wallwalk.functions.numeric import known

MEASUREMENTS = ("bumps", "doors", "distance", "ir")


def is_valid_reading(column: str = "ir") -> Column:
    """True for non-negative readings, including zero. A negative or missing reading is a sensor fault."""
    return known(column) & (F.col(column) >= 0)


def drop_invalid_readings(df: DataFrame, column: str = "ir") -> DataFrame:
    return df.filter(is_valid_reading(column))


def drop_incomplete(df: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> DataFrame:
    return df.filter(known(*columns))


def is_clean() -> Column:
    """True for the telemetry rows that :func:`clean_telemetry` keeps."""
    return is_valid_reading() & known(*MEASUREMENTS)


def clean_telemetry(telemetry: DataFrame) -> DataFrame:
    return drop_incomplete(drop_invalid_readings(telemetry))


def limit_run_duration(df: DataFrame, seconds: float) -> DataFrame:
    return df.filter(F.col("t_us") < seconds_to_micros(seconds))


def select_deduplicated(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``run_id``, ``seq`` and ``columns``, then deduplicate. Only these columns are shuffled."""
    return records.select("run_id", "seq", *columns).distinct()


def count_records(
    records: DataFrame,
    counts: Mapping[str, Column],
    largest: Mapping[str, str] | None = None,
    number: str = "seq",
) -> DataFrame:
    """Return per run the exact distinct record count for each condition, and the maximum of each ``largest`` column.

    Each record sets the bit for its ``number`` in a 64-bit bitmap. Duplicates set the same bit, and bitmaps rather
    than records are shuffled.
    """
    largest = largest or {}
    bit_mask = F.expr(f"shiftleft(1L, int(`{number}` & 63))")
    bitmaps = records.groupBy("run_id", F.shiftright(number, 6)).agg(
        *(
            F.bit_or(F.when(condition, bit_mask).otherwise(0)).alias(name)
            for name, condition in counts.items()
        ),
        *(F.max(column).alias(name) for name, column in largest.items()),
    )
    return bitmaps.groupBy("run_id").agg(
        *(F.sum(F.bit_count(name)).alias(name) for name in counts),
        *(F.max(name).alias(name) for name in largest),
    )


def count_exclusions(telemetry: DataFrame) -> DataFrame:
    """Count the rows that cleaning drops, by run and reason. A row that fails both checks counts as invalid only."""
    is_valid = is_valid_reading()
    conditions = {
        "rows_in": F.lit(True),
        "invalid_ir": ~is_valid,
        "incomplete": is_valid & ~is_clean(),
        "kept": is_clean(),
    }
    return count_records(telemetry, conditions)
