"""Read, validate and parse uploaded CSV logs.

Each file has its own header, and a malformed line invalidates only that file. Spark's CSV reader applies one
schema to all files, so logs are loaded as a table with one row per file and parsed with Spark's string
functions. Quoting is not supported: every comma is a delimiter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.functions.clock import US_PER_SECOND
from wallwalk.operators.joins import join_facts
from wallwalk.sources import files
from wallwalk.sources.lines import strip_byte_order_mark
from wallwalk.sources.log_folders import read_log_folder
from wallwalk.sources.tables import read_table, table_path

# The eight log columns, as expected by the learner and as written by the collector.
LEARNER_COLUMNS = (
    "Time",
    "Number_of_Bumps",
    "Number_of_Doors_Detected",
    "Distance_to_Wall",
    "Right_IR_Reading",
    "Odometer_X_mm",
    "Odometer_Y_mm",
    "Odometer_Heading_degrees",
)
COLLECTOR_COLUMNS = (
    "Time",
    "Number of Bumps",
    "Number of Doors Detected",
    "Distance to Wall",
    "Right IR Reading",
    "Odometer X (mm)",
    "Odometer Y (mm)",
    "Odometer Heading (degrees)",
)
ANNOTATED_COLUMNS = (*COLLECTOR_COLUMNS, "Surface", "Speed")

TELEMETRY_FIELDS = ("t_us", "bumps", "doors", "distance", "ir", "x", "y", "heading")

_LINES_PER_CHUNK = 10_000

_NUMBER_PATTERN = r"\A *-?[0-9]{1,12}(\.[0-9]+)? *\z"
_INTEGER_PART_PATTERN = r"\A *(-?[0-9]{1,12})(\.[0-9]+)? *\z"
_MICROSECOND_PRECISION_PATTERN = (
    r"\A *(-?[0-9]{1,12}(?![0-9])(\.[0-9]{1,6})?)[0-9]* *\z"
)


def read_log_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``log_files`` table from ``source_dir`` if it exists, otherwise the CSV logs in that directory."""
    if files.exists(spark, table_path(source_dir, "log_files")):
        return read_table(spark, source_dir, "log_files")
    return read_log_folder(spark, source_dir)


def inspect_logs(log_files: DataFrame) -> DataFrame:
    """Split each file into ``header`` fields and ``records``, and add their counts and a validation ``verdict``.

    ``unreadable``: no header, or a line with more fields than the header. ``by_name``: all learner columns are
    present. ``by_position``: exactly eight columns. ``rejected``: anything else.
    """
    terminated_content = F.concat(strip_byte_order_mark(F.col("content")), F.lit("\n"))
    lines = F.array_remove(
        F.split(F.replace(terminated_content, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    lines_df = _with_columns_evaluated_once(
        log_files, lines=F.coalesce(lines, F.array())
    )
    split_df = _with_columns_evaluated_once(
        lines_df,
        header=F.coalesce(F.split(F.get("lines", 0), ","), F.array()),
        records=F.slice("lines", 2, F.size("lines")),
    )
    n_columns = F.size("header")
    has_extra_fields = F.exists(
        "records", lambda line: _count_commas(line) >= n_columns
    )
    verdict = (
        F.when((n_columns == 0) | has_extra_fields, "unreadable")
        .when(
            F.size(F.array_except(F.lit(list(LEARNER_COLUMNS)), "header")) == 0,
            "by_name",
        )
        .when(n_columns == len(LEARNER_COLUMNS), "by_position")
        .otherwise("rejected")
    )
    counts = {"n_columns": n_columns, "n_records": F.size("records").cast("bigint")}
    return _with_columns_evaluated_once(
        split_df.drop("lines"), verdict=verdict, **counts
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that Spark does not re-evaluate them in every downstream filter."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def _count_commas(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))


def aggregate_file_verdicts(inspected_df: DataFrame) -> DataFrame:
    """Return one summary row per log. A multi-part log is ``unreadable`` if any of its parts is."""
    return inspected_df.groupBy("file_id", "run_id", "file_name", "uploaded_at").agg(
        F.max("verdict").alias("verdict"),
        F.max("n_columns").alias("n_columns"),
        F.sum("n_records").alias("n_records"),
    )


def is_accepted() -> Column:
    return F.col("verdict").isin("by_name", "by_position")


def refused_files(inspected_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their raw content and verdict so that they can be repaired."""
    return inspected_df.filter(~is_accepted()).drop(
        "header", "records", "n_columns", "n_records"
    )


def get_latest_uploads(verdicts: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``file_id`` of each run's latest accepted upload, breaking ties by highest ``file_id``."""
    latest_file_id = F.max(F.struct("uploaded_at", "file_id"))["file_id"]
    return (
        verdicts.filter(is_accepted())
        .groupBy("run_id")
        .agg(latest_file_id.alias("file_id"))
    )


def _number(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")


def _parse_counter(text: Column) -> Column:
    return F.nullif(F.regexp_extract(text, _INTEGER_PART_PATTERN, 1), F.lit("")).cast(
        "bigint"
    )


def _parse_microseconds(text: Column) -> Column:
    seconds = F.nullif(
        F.regexp_extract(text, _MICROSECOND_PRECISION_PATTERN, 1), F.lit("")
    ).cast("decimal(18,6)")
    return (seconds * US_PER_SECOND).cast("bigint")


def parse_telemetry_fields(raw_fields: Sequence[Column]) -> list[Column]:
    """Parse a log line's eight fields into telemetry columns. Anything but a plain decimal number becomes null."""
    parsers = (_parse_microseconds, _parse_counter, _parse_counter, *[_number] * 5)
    return [
        parse(text).alias(name)
        for parse, text, name in zip(parsers, raw_fields, TELEMETRY_FIELDS, strict=True)
    ]


def _explode_records(inspected_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode to one row per line, with ``seq`` and ``fields``. Large files are chunked and spread across tasks."""
    chunk_starts = F.sequence(F.lit(1), F.size("records") + 1, F.lit(_LINES_PER_CHUNK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("records", start, _LINES_PER_CHUNK)
    )
    line_offset = (
        F.col("lines_before") if "lines_before" in inspected_df.columns else F.lit(0)
    ).alias("before")
    seq = (
        F.col("before")
        + F.col("chunk").cast("bigint") * _LINES_PER_CHUNK
        + F.col("place")
        + 1
    )
    return (
        inspected_df.select(
            "file_id",
            "run_id",
            line_offset,
            *extra_columns,
            F.posexplode(chunks).alias("chunk", "lines"),
        )
        .repartition("file_id", "before", "chunk")
        .select("*", F.posexplode("lines").alias("place", "line"))
        .withColumns({"seq": seq, "fields": F.split("line", ",")})
    )


def parse_logs(inspected_df: DataFrame) -> DataFrame:
    """Parse each data line of the accepted files into a telemetry row, numbered by ``seq`` in file order."""
    header_indices = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in LEARNER_COLUMNS)
    )
    indices = range(len(LEARNER_COLUMNS))
    layout = F.when(F.col("verdict") == "by_name", header_indices).otherwise(
        F.lit(list(indices))
    )
    records = _explode_records(
        _with_columns_evaluated_once(inspected_df.filter(is_accepted()), layout=layout),
        "layout",
    )
    raw_fields = [F.get("fields", F.col("layout")[i]) for i in indices]
    return records.select(
        "file_id", "run_id", "seq", *parse_telemetry_fields(raw_fields)
    )


def parse_current_logs(inspected_df: DataFrame, current_files: DataFrame) -> DataFrame:
    """Return the parsed rows of ``current_files``. The join follows parsing because whole-file rows are far larger."""
    return join_facts(
        parse_logs(inspected_df),
        current_files.select("file_id"),
        "file_id",
        "left_semi",
    )


def parse_annotated_logs(inspected_df: DataFrame) -> DataFrame:
    """Parse the ten-column logs, which also record the surface and the speed setting on every line."""
    annotated_df = inspected_df.filter(
        (F.col("verdict") != "unreadable")
        & (F.col("header") == F.lit(list(ANNOTATED_COLUMNS)))
    )
    *raw_fields, surface, speed = (
        F.get("fields", i) for i in range(len(ANNOTATED_COLUMNS))
    )
    return _explode_records(annotated_df).select(
        "file_id",
        "run_id",
        "seq",
        *parse_telemetry_fields(raw_fields),
        F.nullif(F.trim(surface), F.lit("")).alias("surface"),
        _parse_counter(speed).alias("speed"),
    )


def conform_schema(raw_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cast a log's string columns, as read by Spark's CSV reader, using the same rules as for uploaded files.

    If all learner columns are present, they are matched by name and other columns pass through. Otherwise, exactly
    eight columns besides ``keys`` are matched by position. Any other schema raises ``ValueError``.
    """
    names = [name for name in raw_df.columns if name not in keys]
    if set(LEARNER_COLUMNS) <= set(names):
        names = LEARNER_COLUMNS
    elif len(names) != len(LEARNER_COLUMNS):
        raise ValueError(
            f"expected the columns {LEARNER_COLUMNS} or any eight, found {names}"
        )
    passthrough_columns = (
        raw_df[f"`{name}`"] for name in raw_df.columns if name not in names
    )
    return raw_df.select(
        *passthrough_columns,
        *parse_telemetry_fields([raw_df[f"`{name}`"] for name in names]),
    )
