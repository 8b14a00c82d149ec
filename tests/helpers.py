"""Helpers for building small test tables and comparing results."""

import datetime
import re
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wallwalk.functions.clock import seconds_to_micros
from wallwalk.plans import sql
from wallwalk.session import overridden
from wallwalk.sources.tables import SCHEMAS, table_path

START = datetime.datetime(2025, 3, 3, 8, tzinfo=datetime.UTC)


def at(seconds: float) -> datetime.datetime:
    return START + datetime.timedelta(microseconds=seconds_to_micros(seconds))


def run(rows: Iterable[dict], run_id: int = 1, started_s: float = 0) -> list[dict]:
    """Add the run ID, sequence number and timestamps to rows with a time ``t`` and optional ``delay`` in seconds."""
    records = []
    for seq, row in enumerate(rows, start=1):
        event_s = started_s + row["t"]
        timestamps = {
            "t_us": seconds_to_micros(row["t"]),
            "ts": at(event_s),
            "received_at": at(event_s + row.get("delay", 0)),
        }
        records.append({"run_id": run_id, "seq": seq, **timestamps, **row})
    return records


def ir(
    t: float,
    right: int | None,
    front: int | None = 0,
    left: int | None = 0,
    **more: object,
) -> dict:
    return {"t": t, "kind": "ir", "sensors": [left, 0, front, right], **more}


def bump(t: float, right_on: bool | None = True, **more: object) -> dict:
    return {"t": t, "kind": "bump", "right_on": right_on, **more}


def button_press(t: float, **more: object) -> dict:
    return {"t": t, "kind": "button", "left_on": True, **more}


def pose(
    t: float,
    x: float | None,
    y: float | None,
    heading: float | None = 90.0,
    **more: object,
) -> dict:
    return {
        "t": t,
        "kind": "pose",
        "pose": {"x": x, "y": y, "heading": heading},
        **more,
    }


def telemetry_row(t: float, **overrides: object) -> dict:
    defaults = {
        "bumps": 0,
        "doors": 0,
        "distance": 100.0,
        "ir": 100.0,
        "x": 0.0,
        "y": 0.0,
        "heading": 90.0,
    }
    return {"t": t, **defaults, **overrides}


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(folder: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def values(df: DataFrame, *columns: str, by: str | list[str] = "seq") -> list:
    """Collect the given columns ordered by ``by``, as scalars for a single column or tuples for several."""
    rows = df.orderBy(by).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def collect_seconds(df: DataFrame, column: str = "t_us") -> list[float]:
    return [us / 1e6 for us in values(df, column, by=column)]


def count_scanned_rows(
    spark: SparkSession, path_part: str, action: Callable[[], object]
) -> int:
    """Count the rows output by Parquet scans matching ``path_part`` while ``action`` runs, using Spark SQL metrics."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava

    def get_last_execution_id() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_execution_id = get_last_execution_id()
    total = 0
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        action()
    for execution_id in range(first_execution_id, get_last_execution_id()):
        metrics_text = status_store.executionMetrics(execution_id).mkString("\n") + "\n"
        for node in as_list(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet") and path_part in node.desc():
                metric = next(
                    m
                    for m in as_list(node.metrics())
                    if m.name() == "number of output rows"
                )
                match = re.search(
                    rf"^{metric.accumulatorId()} -> ([0-9,]+)$",
                    metrics_text,
                    re.MULTILINE,
                )
                total += int(match[1].replace(",", "")) if match else 0
    return total


def query(data_dir: str, statement: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), query(data_dir, sql.build_statement(name)))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-8, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(
                    (actual_row, expected_row)
                    for actual_row, expected_row in row_pairs
                    if actual_row[name] != expected_row[name]
                )
            )
