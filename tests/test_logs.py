"""Tests for CSV logs and console captures. All file contents, including the malformed ones, are synthetic."""

import math
from pathlib import Path

import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    bump,
    ir,
    telemetry_row,
    run,
    table,
    values,
    write_tables,
)
from wallwalk.operators.grid import create_literal_df
from wallwalk.plans import collection, learning, logs
from wallwalk.settings import Collector
from wallwalk.sources.logs import (
    ANNOTATED_COLUMNS,
    COLLECTOR_COLUMNS,
    LEARNER_COLUMNS,
    TELEMETRY_FIELDS,
    conform_schema,
    inspect_logs,
    parse_logs,
)
from wallwalk.sources.run_logs import (
    HEADER,
    read_run_log_lines,
    read_run_logs,
    write_run_logs,
)
from wallwalk.sources.versions import (
    get_current_folder,
    get_current_version,
    read_published,
)


@pytest.fixture
def log_folder(tmp_path) -> str:
    contents = {
        "run_7.csv": (
            f"\N{BYTE ORDER MARK}{HEADER}\r\n0.50,0,0,N/A,3.00,0,0,90\r\n\r\n1,1,1,4,4,0,0,90\r\n0,3,2,4,4\r\n"
        ),
        "nested/run_8.CSV": ",".join(reversed(LEARNER_COLUMNS))
        + "\n90,0,0,-1,7,2,1,0.1234567\n",
        "annotated.csv": ",".join(ANNOTATED_COLUMNS)
        + "\n1,0,0,1,1,0,0,90, Felt ,100\n",
        "glued.csv": f"{HEADER}\n1,0,0,1,1,0,0,902,0,0,1,1,0,0,90\n",
        "notes.txt": "not a log",
    }
    for name, content in contents.items():
        file = tmp_path / "logs" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content.encode())
    return str(tmp_path / "logs")


def test_ingest_parses_valid_logs_and_quarantines_invalid_logs(spark, log_folder, out):
    ingested_df = logs.ingest_log_files(spark, log_folder, out)
    assert values(
        ingested_df,
        "run_id",
        "t_us",
        "bumps",
        "distance",
        "ir",
        "heading",
        by=["run_id", "seq"],
    ) == [
        (7, 500_000, 0, None, 3, 90),
        (7, 1_000_000, 1, 4, 4, 90),
        (7, 0, 3, 4, 4, None),
        (8, 123_456, 1, 7, -1, 90),
    ]
    quarantined_rows = values(
        read_published(spark, out, "quarantine"),
        "file_name",
        "verdict",
        "content",
        by="file_name",
    )
    assert [row[:2] for row in quarantined_rows] == [
        ("annotated.csv", "rejected"),
        ("glued.csv", "unreadable"),
    ]
    assert quarantined_rows[1][2] == Path(log_folder, "glued.csv").read_text()


def test_learning_from_logs_reports_exclusions_and_rerun_replaces_model(
    spark, log_folder, out
):
    prior_df = learning.learn_cpts_from_logs(spark, log_folder, out).filter(
        "cpt = 'prior'"
    )
    assert prior_df.select("n", "total").collect() == [(1, 2)]
    assert sorted(read_published(spark, out, "exclusions").collect()) == [
        (7, 3, 0, 1, 2),
        (8, 1, 1, 0, 0),
    ]
    rejected_df = spark.read.csv(
        f"{get_current_folder(spark, out)}/refused_files", header=True
    )
    assert values(rejected_df, "verdict", by="file_name") == ["rejected", "unreadable"]

    learning.learn_cpts_from_logs(spark, f"{log_folder}/nested", out)
    assert read_published(spark, out, "model").agg({"total": "max"}).first()[0] == 0


def test_validation_includes_empty_and_underscore_prefixed_files(
    spark, log_folder, out
):
    Path(log_folder, "nested", "run_2.csv").touch()
    Path(log_folder, "_run_4.csv").write_text(f"{HEADER}\n9,9,9,9,9,9,9,9\n")
    validation_df = logs.validate_log_files(spark, log_folder)
    assert validation_df.count() == 6
    assert values(validation_df.filter("run_id IN (2, 4)"), "verdict", by="run_id") == [
        "unreadable",
        "by_position",
    ]
    assert values(
        logs.ingest_log_files(spark, log_folder, out).filter("run_id = 4"), "bumps"
    ) == [9]
    assert "run_2.csv" in values(
        read_published(spark, out, "quarantine"), "file_name", by="file_name"
    )
    learning.learn_cpts_from_logs(spark, log_folder, out)
    rejected_df = spark.read.csv(
        f"{get_current_folder(spark, out)}/refused_files", header=True
    )
    assert ("run_2.csv", "unreadable") in values(
        rejected_df, "file_name", "verdict", by="file_name"
    )


def test_reuploaded_log_replaces_its_run_even_if_shorter(spark, log_folder, out):
    assert logs.merge_log_uploads(spark, log_folder, out, batches=1).count() == 4
    Path(log_folder, "run_7.csv").write_text(f"{HEADER}\n9,9,9,9,9,9,9,9\n")
    merged_df = logs.merge_log_uploads(spark, log_folder, out, batches=1)
    assert values(merged_df, "run_id", "bumps", by="run_id") == [(7, 9), (8, 1)]


def test_console_recovery_parses_records_and_counts_skipped_lines(spark, tmp_path, out):
    first_record = "0.01,0,0,N/A,N/A,0.00,0.00,90.00"
    second_record = " 0.52,1,0,3.00,-2.00,0.10,5.00,89.90\r"
    lines = [HEADER, first_record, "wheels free, moving", "", second_record]
    (tmp_path / "captures").mkdir()
    (tmp_path / "captures" / "run_3.txt").write_bytes("\n".join(lines).encode())
    records_df = logs.recover_console_telemetry(spark, str(tmp_path / "captures"), out)
    expected = [(3, 2, 10_000, None), (3, 5, 520_000, -2)]
    assert (
        values(records_df, "run_id", "line_no", "t_us", "ir", by="line_no") == expected
    )
    assert read_published(spark, out, "skipped_lines").collect() == [(3, 5, 3)]


def test_parsing_long_log_preserves_line_numbers(spark):
    content = "\n".join([HEADER, *(f"0,{line_no}" for line_no in range(1, 30_001))])
    parsed_df = parse_logs(
        inspect_logs(
            table(spark, "log_files", [{"file_id": 1, "run_id": 1, "content": content}])
        )
    )
    assert values(parsed_df, "seq", "bumps") == [
        (line_no, line_no) for line_no in range(1, 30_001)
    ]


def create_string_df(spark, names):
    return create_literal_df(
        spark,
        [map(str, range(len(names)))],
        ", ".join(f"`{name}` string" for name in names),
    )


def test_conform_schema_matches_columns_by_name_then_by_position(spark):
    conformed_df = conform_schema(
        create_string_df(spark, ["Notes", *reversed(LEARNER_COLUMNS)])
    )
    assert conformed_df.columns == ["Notes", *TELEMETRY_FIELDS]
    assert conformed_df.first() == ("0", 8_000_000, 7, 6, 5, 4, 3, 2, 1)
    assert conform_schema(create_string_df(spark, COLLECTOR_COLUMNS)).first() == tuple(
        range(8)
    )
    with pytest.raises(ValueError, match="any eight"):
        conform_schema(create_string_df(spark, ANNOTATED_COLUMNS))


def test_log_writer_formats_null_non_finite_and_extreme_values(spark, out):
    rows = [
        telemetry_row(0.004, bumps=None, distance=-0.001, ir=math.inf, x=math.nan),
        telemetry_row(1234567.891, distance=1e40, ir=1e7),
    ]
    write_run_logs(table(spark, "telemetry", run(rows) * 2), out)
    assert values(read_run_log_lines(spark, out), "line", by="line_no") == [
        HEADER,
        "0.00,,0,0.00,N/A,0.00,0.00,0.00",
        f"1234567.89,0,0,1{'0' * 40}.00,10000000.00,0.00,0.00,90.00",
    ]


def test_logs_round_trip_and_only_long_runs_are_split(spark, out):
    long_run = run(
        [telemetry_row(step * 3600, bumps=step, x=step / 4) for step in range(600)],
        run_id=-1,
    )
    telemetry_df = table(
        spark,
        "telemetry",
        long_run + run([telemetry_row(0), telemetry_row(80_000, ir=None)], run_id=2),
    )
    write_run_logs(telemetry_df, out)
    assert_same_rows(
        read_run_logs(spark, out), telemetry_df.select("run_id", *TELEMETRY_FIELDS)
    )
    assert len(list(Path(out, "run_id=-1").glob("*.csv"))) > 1
    assert len(list(Path(out, "run_id=2").glob("*.csv"))) == 1
    header, *lines = values(
        read_run_log_lines(spark, out).filter("run_id = -1"),
        "line_no",
        "line",
        by="line_no",
    )
    assert header == (0, HEADER)
    assert [(line_no, int(line.split(",")[1])) for line_no, line in lines] == [
        (step + 1, step) for step in range(600)
    ]


def test_export_has_one_header_per_run_and_can_be_reingested(spark, out):
    long_run = run(
        [telemetry_row(90_000 + step * 3600, bumps=step) for step in range(200)],
        run_id=7,
    )
    telemetry_df = table(
        spark,
        "telemetry",
        long_run + run([telemetry_row(0), telemetry_row(1)], run_id=-2),
    )
    write_run_logs(telemetry_df, out)
    part_files = sorted(Path(out, "run_id=7").glob("*.csv"))
    written_lines = "".join(
        part_file.read_text() for part_file in part_files
    ).splitlines()
    assert len(part_files) > 1 and written_lines.count(HEADER) == 1
    assert (
        values(
            read_run_log_lines(spark, out).filter("run_id = 7"), "line", by="line_no"
        )
        == written_lines
    )

    assert values(
        logs.validate_log_files(spark, out), "run_id", "n_records", by="run_id"
    ) == [(-2, 2), (7, 200)]
    columns = ["run_id", "seq", *TELEMETRY_FIELDS]
    for load in (logs.ingest_log_files, logs.merge_log_uploads):
        assert_same_rows(load(spark, out).select(columns), telemetry_df.select(columns))


def test_workflow_reruns_when_config_or_input_changes(spark, tmp_path, out):
    def count_training_ticks(limit_s: float) -> int:
        model_df = collection.collect_and_learn_cpts(
            spark, str(tmp_path), out, Collector(run_limit_s=limit_s)
        )
        return model_df.filter("cpt = 'prior'").first().total

    write_tables(tmp_path, {"readings": run(ir(t, 0) for t in range(50))})
    assert (count_training_ticks(10), count_training_ticks(40)) == (19, 79)
    write_tables(tmp_path, {"readings": run(ir(t, 0) for t in range(5))})
    assert count_training_ticks(40) == 9


def test_collector_writes_logs_samples_and_totals_within_run_limit(
    spark, tmp_path, out
):
    rows = run(
        [ir(0, 0), ir(5, 50, front=11), bump(9.9), ir(10, 0, front=12), ir(11, 99)]
    )
    data_dir = write_tables(tmp_path, {"readings": rows})
    telemetry_df = collection.collect_telemetry(
        spark, data_dir, out, Collector(run_limit_s=10)
    )
    assert telemetry_df.count() == 20
    assert_same_rows(
        read_run_logs(spark, f"{get_current_folder(spark, out)}/logs"), telemetry_df
    )
    assert values(read_published(spark, out, "front_samples"), "front") == [11]
    assert read_published(spark, out, "totals").select("bumps", "doors").collect() == [
        (1, 1)
    ]


def test_workflow_skips_completed_stage_and_reruns_interrupted_stage(
    spark, small_dir, out, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(learning, "write_cpt_tables", raise_interrupted)
        collection.collect_and_learn_cpts(spark, small_dir, out)
    for _ in range(2):
        model_df = collection.collect_and_learn_cpts(spark, small_dir, out)
        assert_matches_sql(model_df, "collect_and_learn_cpts", small_dir)
        assert [
            get_current_version(spark, f"{out}/{stage}").number
            for stage in ("collected", "learned")
        ] == [1, 2]
