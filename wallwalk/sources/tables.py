"""Schemas and readers for the fleet's Parquet tables, each stored as ``NAME.parquet`` in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wallwalk.operators.crowding import plan_skew_mitigation

_RECORD_BASE_SCHEMA = (
    "run_id bigint, seq bigint, t_us bigint, ts timestamp, received_at timestamp"
)

SCHEMAS = {
    "robots": "robot_id bigint, nickname string, cal_a double, cal_b double",
    "runs": (
        "run_id bigint, robot_id bigint, corridor_id bigint, program string, started_at timestamp, "
        "surface string, speed int"
    ),
    "readings": (
        f"{_RECORD_BASE_SCHEMA}, kind string, sensors array<bigint>, pose struct<x: double, y: double, heading: double>, "
        "left_on boolean, right_on boolean"
    ),
    "telemetry": (
        f"{_RECORD_BASE_SCHEMA}, bumps bigint, doors bigint, distance double, ir double, x double, y double, heading double"
    ),
    "log_files": "file_id bigint, run_id bigint, file_name string, uploaded_at timestamp, content string",
    "console_lines": "run_id bigint, line_no bigint, line string",
    "cpt_edits": (
        "edit_id bigint, robot_id bigint, edited_at timestamp, cpt string, parents string, outcome string, "
        "weight double"
    ),
    "calibration_samples": "sample_id bigint, robot_id bigint, measured_at timestamp, true_cm double, ir double",
    "door_marks": "mark_id bigint, run_id bigint, start_us bigint, end_us bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a table with its declared schema.

    Columns missing from the files are read as null. A missing ``required`` column raises ``ValueError``.
    """
    path = table_path(data_dir, name)
    if required:
        require_columns(spark.read.parquet(path), required)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_records(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read ``readings`` or ``telemetry`` for processing in run order, mitigating skew. This may drop duplicates."""
    records = read_table(spark, data_dir, name, required)
    return records.transform(plan_skew_mitigation(records))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
