"""Splitting a historical table into chronological batches, for backfilling a store."""

import datetime
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.clock import utc_month


def split_by_equal_periods(
    df: DataFrame, timestamp_col: str, num_periods: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per equal-length period, oldest first. The periods cover the full time range of ``df``."""
    min_us, max_us = df.agg(
        F.unix_micros(F.min(timestamp_col)), F.unix_micros(F.max(timestamp_col))
    ).first()
    if min_us is None:
        return
    period_us = (max_us - min_us) // num_periods + 1
    for start_us in range(min_us, min_us + num_periods * period_us, period_us):
        yield df.filter(
            F.col(timestamp_col).between(
                *(
                    F.timestamp_micros(F.lit(us))
                    for us in (start_us, start_us + period_us - 1)
                )
            )
        )


def split_by_month(
    df: DataFrame, timestamp_col: str
) -> Iterator[tuple[datetime.date, DataFrame]]:
    """Yield the start date and rows of each non-empty UTC month, oldest first."""
    for month in sorted(df.agg(F.collect_set(utc_month(timestamp_col))).first()[0]):
        next_month = (month + datetime.timedelta(days=31)).replace(day=1)
        start, end = (
            F.lit(f"{day}T00:00:00Z").cast("timestamp") for day in (month, next_month)
        )
        yield month, df.filter(
            (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)
        )
