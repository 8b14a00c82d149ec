"""Date-partitioned tables, with reads pruned to the time periods that a batch covers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.clock import seconds_to_micros, utc_date
from wallwalk.functions.numeric import floor_div
from wallwalk.sources import files

PERIOD_US = seconds_to_micros(300)
TIME_COLUMNS_SCHEMA = "period bigint, event_date date"


def time_columns() -> dict[str, Column]:
    """Return the five-minute period and UTC date of a record's event time. Duplicates share both values."""
    return {
        "period": floor_div(F.unix_micros("ts"), PERIOD_US),
        "event_date": utc_date("ts"),
    }


def append_partitioned_by_date(
    df: DataFrame,
    root: str,
    partition_columns: Sequence[str] = (),
    by_time: bool = False,
) -> None:
    """Append rows partitioned by ``partition_columns`` and date, sorted by period to enable Parquet data skipping.

    Set ``by_time`` to skip the shuffle when ``df`` is already partitioned by time.
    """
    partition_columns = [*partition_columns, "event_date"]
    sorted_df = (
        df if by_time else df.hint("rebalance", *partition_columns)
    ).sortWithinPartitions(*partition_columns, "period")
    sorted_df.write.parquet(root, mode="append", partitionBy=partition_columns)


def read_matching_periods(
    batch_df: DataFrame, root: str, schema: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """Read the stored rows for the periods in ``batch_df``, listing files only in the matching date partitions."""
    spark = batch_df.sparkSession
    periods, dates = batch_df.agg(
        F.collect_set("period"), F.collect_set("event_date")
    ).first()
    date_partitions = {f"event_date={date}" for date in dates}
    paths = [
        f"{root}/{folder}/{name}"
        for folder in subfolders
        for name in date_partitions.intersection(
            files.list_names(spark, f"{root}/{folder}", "event_date=")
        )
    ]
    stored_df = spark.read.schema(schema).parquet(*paths)
    return stored_df.filter(f"period IN ({', '.join(map(str, periods)) or 'NULL'})")
