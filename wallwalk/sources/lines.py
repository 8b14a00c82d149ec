"""Read text files as numbered lines and derive run IDs from file paths."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.operators.running import running_sum, with_running_aggregates
from wallwalk.operators.slices import Order

# Captures the run ID and part number from the path of an exported log's part file.
EXPORTED_PART_PATTERN = r"/run_id=(-?[0-9]+)/part-([0-9]+)-[^/]+\z"
_RUN_FILE_NAME_PATTERN = r"(?i)/[._]?run[_-]?([0-9]+)\.[a-z]+\z"


def run_id_from_path(path: Column) -> Column:
    """Parse the run ID from an exported part's path or a name like ``run_12.csv``, falling back to a path hash."""
    parsed_ids = (
        F.regexp_extract(path, pattern, 1).try_cast("bigint")
        for pattern in (EXPORTED_PART_PATTERN, _RUN_FILE_NAME_PATTERN)
    )
    return F.coalesce(*parsed_ids, F.xxhash64(path))


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``line`` of the files under ``folder``. ``block`` and ``row`` order the lines within each ``path``.

    Large files are split into blocks and read in parallel.
    """
    return spark.read.text(str(folder), lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )


def add_line_numbers(lines: DataFrame, key: str) -> DataFrame:
    """Add a 1-based ``line_no`` within each ``key``, ordered by ``block`` and ``row``."""
    order = Order(keys=(key,), axis="block", ties=("row",), width=1)
    return with_running_aggregates(lines, {"line_no": running_sum(F.lit(1))}, order)
