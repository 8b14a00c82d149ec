"""Read and write telemetry as one CSV log per run, in the collector's format.

Each run's log is stored in the folder ``run_id=N``. It is a single file unless the run lasts over a day and is split
across tasks. In that case the log is its part files concatenated in numeric order, and only the first has the header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.functions.clock import US_PER_DAY, US_PER_SECOND
from wallwalk.functions.geometry import POSE_COLUMNS
from wallwalk.functions.numeric import finite
from wallwalk.operators.slices import SLICE_COLUMN, Order, is_first_copy
from wallwalk.session import (
    materialize,
    overridden,
    task_count,
    compute_partition_count,
)
from wallwalk.sources.lines import EXPORTED_PART_PATTERN, add_line_numbers, scan_lines
from wallwalk.sources.logs import COLLECTOR_COLUMNS, TELEMETRY_FIELDS, conform_schema
from wallwalk.sources.run_files import is_indexed, read_run_files, write_run_files

HEADER = ",".join(COLLECTOR_COLUMNS)
MISSING_VALUE = "N/A"

_DAY_SLICED_ORDER = Order(width=US_PER_DAY)
_MAX_PART_BYTES = 2**40


def _format_two_decimals(value: Column) -> Column:
    # The cast is fast and never produces negative zero. Fall back to format_string only on decimal overflow.
    return F.coalesce(
        value.try_cast("decimal(38,2)").cast("string"),
        F.format_string("%.2f", value.cast("double")),
    )


def format_log_fields() -> list[Column]:
    """Format the eight telemetry fields as strings, matching the collector's output."""
    seconds = F.col("t_us").cast("decimal(19,0)") / US_PER_SECOND
    return [
        _format_two_decimals(seconds),
        F.col("bumps").cast("string"),
        F.col("doors").cast("string"),
        *(
            F.when(finite(name), _format_two_decimals(F.col(name))).otherwise(
                MISSING_VALUE
            )
            for name in ("distance", "ir")
        ),
        *(
            F.when(finite(*POSE_COLUMNS), _format_two_decimals(F.col(name))).otherwise(
                "0.00"
            )
            for name in POSE_COLUMNS
        ),
    ]


def write_run_logs(telemetry: DataFrame, folder: str) -> None:
    """Write each run's deduplicated rows in run order. Without ``seq``, ``t_us`` must be unique within a run."""
    rows = (
        telemetry
        if "seq" in telemetry.columns
        else telemetry.withColumn("seq", F.col("t_us"))
    )
    rows = rows.select(
        "run_id",
        _DAY_SLICED_ORDER.slice_number(rows).alias(SLICE_COLUMN),
        "seq",
        *TELEMETRY_FIELDS,
    )
    # Header rows have a null t_us, so they sort before the data rows in each run's first slice.
    headers = rows.groupBy("run_id").agg(F.min(SLICE_COLUMN).alias(SLICE_COLUMN))
    is_header = F.isnull("t_us")
    line = F.when(is_header, HEADER).otherwise(
        F.concat_ws(",", *(F.ifnull(text, F.lit("")) for text in format_log_fields()))
    )
    lines = (
        rows.unionByName(headers, allowMissingColumns=True)
        .repartitionByRange(compute_partition_count(rows), "run_id", SLICE_COLUMN)
        .withColumn("_first", is_first_copy())
        .filter(F.col("_first") | is_header)
        .sortWithinPartitions("run_id", SLICE_COLUMN, *_DAY_SLICED_ORDER.position)
        .select("run_id", line.alias("line"))
    )
    write_run_files(lines, folder)


def _listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap partition discovery parallelism, to avoid one listing task per run folder."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": task_count(spark)
    }


def read_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported logs as typed telemetry, matching columns by position."""
    if is_indexed(spark, folder):
        rows = (
            read_run_files(spark, folder)
            .filter("line_no > 0")
            .withColumn("fields", F.split("line", ","))
        )
        raw_df = rows.select(
            *(
                F.get("fields", i).alias(name)
                for i, name in enumerate(COLLECTOR_COLUMNS)
            ),
            "run_id",
        )
    else:
        schema = ", ".join(
            [*(f"`{name}` string" for name in COLLECTOR_COLUMNS), "run_id bigint"]
        )
        with overridden(spark, _listing_settings(spark)):
            lines = spark.read.csv(folder, schema)
        raw_df = lines.filter(lines[0] != COLLECTOR_COLUMNS[0])
    return conform_schema(raw_df, keys=["run_id"])


def read_run_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported logs as text lines. The header is line 0 and data rows start at 1."""
    if is_indexed(spark, folder):
        return read_run_files(spark, folder)
    with overridden(spark, _listing_settings(spark)):
        lines = scan_lines(spark, folder)
    run_id, part = (
        F.regexp_extract("path", EXPORTED_PART_PATTERN, group).cast("bigint")
        for group in (1, 2)
    )
    block = part * _MAX_PART_BYTES + F.col("block")
    # Materialize because line numbering scans its input twice, and opening the small files dominates the cost.
    materialized_df = materialize(
        lines.select(run_id.alias("run_id"), block.alias("block"), "row", "line")
    )
    return add_line_numbers(materialized_df, "run_id").selectExpr(
        "run_id", "line_no - 1 AS line_no", "line"
    )
