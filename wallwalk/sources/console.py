"""Parse captured console output, which mixes telemetry records and status lines with free-text messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.functions.clock import US_PER_SECOND
from wallwalk.operators.cleaning import count_records
from wallwalk.operators.running import latest, upcoming, with_running_aggregates
from wallwalk.operators.slices import Order
from wallwalk.sources import files
from wallwalk.sources.lines import (
    add_line_numbers,
    run_id_from_path,
    scan_lines,
    strip_byte_order_mark,
)
from wallwalk.sources.logs import TELEMETRY_FIELDS, parse_telemetry_fields
from wallwalk.sources.tables import read_table, table_path

# Regex patterns for the lines that the robots print.
_COUNT_PATTERN = r"[0-9]{1,12}"
_DECIMAL_PATTERN = r"-?[0-9]{1,12}\.[0-9]{2}"
_RECORD_PATTERN = rf"\A{_DECIMAL_PATTERN},{_COUNT_PATTERN},{_COUNT_PATTERN},({_DECIMAL_PATTERN}|N/A),({_DECIMAL_PATTERN}|N/A),{_DECIMAL_PATTERN},{_DECIMAL_PATTERN},{_DECIMAL_PATTERN}\z"
_STATUS_PATTERN = (
    rf"\AState: ([A-Za-z ]+), Side: (Right|Left), Distance: ({_DECIMAL_PATTERN})cm, Correction: ({_DECIMAL_PATTERN}), "
    rf"Possible Doors Detected: ({_COUNT_PATTERN})\z"
)
_DOOR_TOTAL_PATTERN = rf"\ATotal doors detected: ({_COUNT_PATTERN})\z"
_BUMP_TOTAL_PATTERN = rf"\AFinal number of bumps detected: ({_COUNT_PATTERN})\z"
_EVENT_PATTERNS = {
    "front": rf"\Aahead: {_DECIMAL_PATTERN}\z",
    "bump": rf"\Aright bumper hit, {_COUNT_PATTERN} so far\z",
    "door": rf"\Adoorway {_COUNT_PATTERN} noted\z",
    "possible_door": rf"\Athat may be doorway {_COUNT_PATTERN}\z",
}

LINE_ORDER = Order(axis="line_no", ties=(), width=8192)


def read_capture_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files under ``folder``, one per run, into the ``console_lines`` schema."""
    lines = (
        scan_lines(spark, folder)
        .withColumns({"run_id": run_id_from_path(F.col("path"))})
        .drop("path")
    )
    return add_line_numbers(lines, "run_id").select(
        "run_id", "line_no", strip_byte_order_mark(F.col("line")).alias("line")
    )


def read_console_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``console_lines`` table under ``source`` if it exists, otherwise the raw capture files there."""
    if files.exists(spark, table_path(source, "console_lines")):
        return read_table(spark, source, "console_lines")
    return read_capture_folder(spark, source)


def _trimmed_line() -> Column:
    return F.btrim("line", F.lit(" \t\r"))


def is_record() -> Column:
    return _trimmed_line().rlike(_RECORD_PATTERN).eqNullSafe(True)


def _filter_distinct_matches(console: DataFrame, pattern: str) -> DataFrame:
    return (
        console.select("run_id", "line_no", _trimmed_line().alias("text"))
        .filter(F.col("text").rlike(pattern))
        .distinct()
    )


def extract_records(console: DataFrame) -> DataFrame:
    """Parse complete telemetry records into typed columns. Values are not cleaned."""
    records = _filter_distinct_matches(console, _RECORD_PATTERN).withColumn(
        "fields", F.split("text", ",")
    )
    raw_fields = [F.get("fields", index) for index in range(len(TELEMETRY_FIELDS))]
    return records.select("run_id", "line_no", *parse_telemetry_fields(raw_fields))


def count_skipped_lines(console: DataFrame) -> DataFrame:
    """Count each run's total ``lines`` and the ``skipped`` lines that are not telemetry records."""
    return count_records(
        console, {"lines": F.lit(True), "skipped": ~is_record()}, number="line_no"
    )


def extract_status(console: DataFrame) -> DataFrame:
    """Parse the two-leg controller's status lines into typed columns."""
    state, side, distance, correction, doors = (
        F.regexp_extract("text", _STATUS_PATTERN, group) for group in range(1, 6)
    )
    # Adding zero normalizes -0.0 to 0.0.
    return _filter_distinct_matches(console, _STATUS_PATTERN).select(
        "run_id",
        "line_no",
        state.alias("state"),
        F.when(side == "Right", "right").otherwise("left").alias("side"),
        (distance.cast("double") + 0.0).alias("distance_cm"),
        (correction.cast("double") + 0.0).alias("correction"),
        doors.cast("bigint").alias("doors"),
    )


def extract_events(console: DataFrame) -> DataFrame:
    """Extract front distance, bump and door events, each with the timestamps of the previous and next record."""
    text = F.col("text")
    is_front = F.col("event") == "front"
    lines = _filter_distinct_matches(
        console, "|".join([_RECORD_PATTERN, *_EVENT_PATTERNS.values()])
    ).select(
        "run_id",
        "line_no",
        F.coalesce(
            *(
                F.when(text.rlike(pattern), event)
                for event, pattern in _EVENT_PATTERNS.items()
            )
        ).alias("event"),
        F.regexp_extract(text, "-?[0-9][0-9.]*", 0)
        .cast("decimal(14,2)")
        .alias("number"),
    )
    t_us = F.when(F.isnull("event"), (F.col("number") * US_PER_SECOND).cast("bigint"))
    neighbour_times = {"prev_t_us": latest(t_us), "next_t_us": upcoming(t_us)}
    timestamped_lines = with_running_aggregates(
        LINE_ORDER.gathered(lines), neighbour_times, LINE_ORDER
    )
    return timestamped_lines.filter(F.isnotnull("event")).select(
        "run_id",
        "line_no",
        "event",
        F.when(~is_front, F.col("number")).cast("bigint").alias("counter"),
        F.when(is_front, F.col("number")).cast("double").alias("front"),
        "prev_t_us",
        "next_t_us",
    )


def reconcile_totals(console: DataFrame) -> DataFrame:
    """Compare each run's last printed totals with the counters in its last record, and add a ``verdict``."""

    def last_matching_line(pattern: str) -> Column:
        return F.max_by("text", F.when(F.col("text").rlike(pattern), F.col("line_no")))

    def printed_total(pattern: str) -> Column:
        return F.regexp_extract(last_matching_line(pattern), pattern, 1).cast("bigint")

    def logged_total(counter: str) -> Column:
        return F.split(last_matching_line(_RECORD_PATTERN), ",")[
            TELEMETRY_FIELDS.index(counter)
        ].cast("bigint")

    verdict = (
        F.when(F.isnull("logged_doors"), "no_records")
        .when(F.isnull("printed_doors") | F.isnull("printed_bumps"), "no_totals")
        .when(
            F.expr("printed_doors = logged_doors AND printed_bumps = logged_bumps"),
            "match",
        )
        .otherwise("mismatch")
    )
    return (
        console.withColumn("text", _trimmed_line())
        .groupBy("run_id")
        .agg(
            printed_total(_DOOR_TOTAL_PATTERN).alias("printed_doors"),
            printed_total(_BUMP_TOTAL_PATTERN).alias("printed_bumps"),
            logged_total("doors").alias("logged_doors"),
            logged_total("bumps").alias("logged_bumps"),
        )
        .withColumn("verdict", verdict)
    )
