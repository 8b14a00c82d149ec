"""Query plan checks for skewed data, where a single run holds a third of all rows."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    ir,
    telemetry_row,
    count_scanned_rows,
    run,
    table,
    write_tables,
)
from wallwalk.models.hidden_states import label_states, observe, build_initial_chain
from wallwalk.operators.crowding import (
    MAX_ROWS_PER_SLICE_KEY,
    SkewMitigation,
    plan_skew_mitigation,
)
from wallwalk.operators.joins import join_facts
from wallwalk.operators.running import previous, with_running_aggregates
from wallwalk.operators.slices import RUN_ORDER, SLICE_COLUMN, SLICE_SECONDS_KEY
from wallwalk.plans.catalog import get_all_jobs
from wallwalk.reports.health import compute_delivery_stats
from wallwalk.session import (
    CHECKPOINT_DIR_KEY,
    ROWS_PER_TASK_KEY,
    new_scratch_path,
    overridden,
    get_shared_folder,
)
from wallwalk.sources import tables
from wallwalk.stores.records import RecordStore

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    """Yield 60,000 rows, a third of them in run 0 at ten rows per second."""
    with overridden(spark, LARGE_SCALE_CONF):
        run_id = (
            F.when(F.col("id") % 3 == 0, 0)
            .otherwise(F.col("id") % 1000)
            .alias("run_id")
        )
        seq = F.col("id").alias("seq")
        yield spark.range(60_000, numPartitions=12).select(
            run_id, seq, F.expr("id * 33333 AS t_us")
        )


def max_partition_share(df: DataFrame) -> float:
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_window_spreads_skewed_run_across_partitions(skewed):
    assert (
        max_partition_share(
            with_running_aggregates(skewed, {"before": previous(F.col("seq"))})
        )
        < 0.1
    )


@pytest.mark.parametrize(
    "crowding",
    [
        {"t_us": "if(run_id = 0, seq, t_us)"},
        {"t_us": "if(run_id = 0, 0, t_us)", "seq": "if(run_id = 0, 0, seq)"},
        {"t_us": "if(run_id = 0 AND seq % 1000 > 0, 5000000, t_us)"},
        {"t_us": "if(run_id = 0, -t_us, t_us)"},
    ],
    ids=[
        "a dense run",
        "copies of one record",
        "a stuck clock",
        "times before the start",
    ],
)
def test_skew_mitigation_limits_slice_size_without_changing_results(
    spark, skewed, crowding
):
    records = skewed.withColumns(
        {name: F.expr(expr) for name, expr in crowding.items()}
    )
    with overridden(spark, {MAX_ROWS_PER_SLICE_KEY: 500}):
        mitigated = records.transform(plan_skew_mitigation(records))
    aggregates = {"before": previous(F.col("seq"))}
    assert_same_rows(
        *(
            with_running_aggregates(df, aggregates, drop_repeats=True)
            for df in (mitigated, records)
        )
    )
    assert max_partition_share(RUN_ORDER.sliced(records)) > 0.33
    assert max_partition_share(RUN_ORDER.sliced(mitigated)) < 0.1
    assert (
        RUN_ORDER.sliced(mitigated)
        .groupBy("run_id", SLICE_COLUMN)
        .count()
        .filter("count > 500")
        .isEmpty()
    )


def test_skew_mitigation_is_noop_without_oversized_slices(spark, skewed):
    with overridden(spark, {MAX_ROWS_PER_SLICE_KEY: 500}):
        assert plan_skew_mitigation(skewed) == SkewMitigation()


def test_skew_planning_rescans_only_files_of_skewed_run(spark, skewed, out):
    records = skewed.withColumn("t_us", F.expr("if(run_id = 0, seq, t_us)"))
    records.filter("run_id = 0 AND seq < 3000").write.parquet(out)
    records.filter("run_id != 0").write.parquet(out, mode="append")
    records, mitigations = spark.read.parquet(out), []
    with overridden(spark, {MAX_ROWS_PER_SLICE_KEY: 500}):
        scans = (
            count_scanned_rows(
                spark, out, lambda: mitigations.append(plan_skew_mitigation(records))
            )
            / records.count()
        )
    assert list(mitigations[0].cuts) == [0] and 1 < scans < 1.2


@pytest.fixture(scope="module")
def crowded_dir(odd_tables, tmp_path_factory) -> str:
    """Write the edge-case dataset with one record heavily duplicated and every clock stuck from 10 s until 50 s."""
    skewed_tables = dict(odd_tables)
    for source in ("readings", "telemetry"):
        rows = [
            row | {"t_us": 10_000_000} if 10e6 < row["t_us"] < 50e6 else row
            for row in odd_tables[source]
        ]
        skewed_tables[source] = rows + rows[:1] * 2000
    return write_tables(tmp_path_factory.mktemp("crowded"), skewed_tables)


@pytest.mark.parametrize(
    "name",
    [
        "telemetry_features",
        "two_leg_control_trace",
        "stuck_channel_stretches",
        "collect_telemetry",
        "align_pose_asof",
    ],
)
def test_jobs_match_sql_with_skew_mitigation(spark, crowded_dir, name):
    with overridden(spark, {SLICE_SECONDS_KEY: 300, MAX_ROWS_PER_SLICE_KEY: 40}):
        mitigation = plan_skew_mitigation(
            tables.read_table(spark, crowded_dir, "telemetry")
        )
        assert mitigation.repeating_runs and any(
            cuts.stuck and cuts.start < cuts.end for cuts in mitigation.cuts.values()
        )
        assert_matches_sql(get_all_jobs()[name](spark, crowded_dir), name, crowded_dir)


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("collect_telemetry", "readings"),
        ("two_leg_control_trace", "readings"),
        ("belief_map_export", "telemetry"),
    ],
)
def test_job_scans_source_at_most_twice_after_skew_check(
    spark, small_dir, name, source
):
    row_count = tables.read_table(spark, small_dir, source).count()
    scans = (
        count_scanned_rows(
            spark,
            f"{source}.parquet",
            lambda: get_all_jobs()[name](spark, small_dir).collect(),
        )
        / row_count
    )
    assert 2 <= scans <= 3


def test_join_spreads_skewed_run_across_partitions(skewed):
    run_counts = skewed.groupBy("run_id").count()
    assert max_partition_share(skewed.join(run_counts, "run_id")) > 0.33
    assert max_partition_share(join_facts(skewed, run_counts, "run_id")) < 0.1


@pytest.mark.parametrize(
    "name",
    ["calibrated_distances", "ir_quantiles_approx", "tuned_door_probability_asof"],
)
def test_jobs_use_skew_join_on_run_id(spark, tmp_path, name):
    sizes = {0: 3000} | dict.fromkeys(range(1, 100), 30)
    rows = [
        row
        for run_id, size in sizes.items()
        for row in run((telemetry_row(t) | ir(t, t) for t in range(size)), run_id)
    ]
    runs = [{"run_id": run_id, "robot_id": run_id} for run_id in sizes]
    robots = [{"robot_id": run_id, "cal_a": 1.0, "cal_b": 1.0} for run_id in sizes]
    data_dir = write_tables(
        tmp_path, {"readings": rows, "telemetry": rows, "runs": runs, "robots": robots}
    )
    with overridden(spark, LARGE_SCALE_CONF):
        assert re.search(
            r"Join\(skew=true\) \[run_id#\w+\]",
            executed_plan(get_all_jobs()[name](spark, data_dir)),
        )


@pytest.mark.parametrize(
    "name",
    ["control_ticks", "detect_doors", "calibrated_distances", "wall_distribution"],
)
def test_jobs_match_sql_with_auto_broadcast_disabled(spark, odd_dir, name):
    with overridden(spark, LARGE_SCALE_CONF):
        assert_matches_sql(get_all_jobs()[name](spark, odd_dir), name, odd_dir)


def test_telemetry_features_shuffle_once_and_prune_columns(spark, small_dir):
    with overridden(
        spark, {**LARGE_SCALE_CONF, "spark.sql.maxMetadataStringLength": 1000}
    ):
        plan = executed_plan(get_all_jobs()["telemetry_features"](spark, small_dir))
    left_subplan = plan[plan.index("SortMergeJoin") : plan.index("FileScan")]
    assert left_subplan.count("Exchange") == 1
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "run_id:bigint,seq:bigint,t_us:bigint,bumps:bigint,doors:bigint,distance:double,ir:double"
    }
    assert "GreaterThanOrEqual(ir,0.0)" in plan and "Python" not in plan


def test_delivery_stats_scale_partitions_with_row_count_and_avoid_grouping_by_seq(
    spark,
):
    rows = run(ir(t, 0, delay=61 if t == 5 else 0) for t in range(100))
    with overridden(spark, {ROWS_PER_TASK_KEY: 10}):
        report = compute_delivery_stats(
            table(spark, "readings", (rows[:50] + rows[55:]) * 2)
        )
        plan = executed_plan(report)
    assert report.collect() == [(1, 95, 95, 5, 1, 1, 61_000_000)]
    assert re.search(r"hashpartitioning\(run_id.*, 19\)", plan)
    assert not re.search(r"Aggregate\(keys=\[[^\]]*\bseq#", plan)


def test_hidden_states_scale_partitions_with_row_count_without_changing_labels(spark):
    rows = [
        row
        for run_id in range(20)
        for row in run((ir(t, t * 37 % 900) for t in range(60)), run_id)
    ]
    readings = table(spark, "readings", rows)
    with overridden(spark, {ROWS_PER_TASK_KEY: 100}):
        observations = observe(readings)
        labelled = label_states(observations, build_initial_chain())
    assert (
        max_partition_share(observations) < 0.2 and max_partition_share(labelled) < 0.2
    )
    with overridden(spark, {SLICE_SECONDS_KEY: 300}):
        assert_same_rows(
            labelled, label_states(observe(readings), build_initial_chain())
        )


def test_record_merge_shuffles_payload_columns_once(spark, tmp_path, out, monkeypatch):
    store = RecordStore(spark, out)
    rows = run(ir(t, t) for t in range(400))
    plans = []
    write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
        )
        write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    for name, batch in {"first": rows[:350], "second": rows[250:] * 2}.items():
        store.merge(
            tables.read_table(
                spark, write_tables(tmp_path / name, {"readings": batch}), "readings"
            )
        )
    assert sorted(row.seq for row in store.landed().collect()) == list(range(1, 401))
    shuffled_column_counts = re.findall(r"\) Exchange\nInput \[(\d+)\]", plans[-1])
    assert sum(int(count) > 3 for count in shuffled_column_counts) == 1


def test_door_scores_scan_sensors_column_once(spark, small_dir):
    plan = executed_plan(get_all_jobs()["door_scores"](spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*sensors", plan)) == 1


def test_result_survives_loss_of_all_shuffle_output(spark, odd_dir):
    result = get_all_jobs()["door_positions"](spark, odd_dir)
    result.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result, "door_positions", odd_dir)


class ClusterWithoutCheckpointDir:
    master = "yarn"
    conf = {CHECKPOINT_DIR_KEY: None}

    def __init__(self) -> None:
        self.sparkContext = self
        self.getCheckpointDir = lambda: None


def test_scratch_paths_are_unique_and_require_shared_storage_on_cluster(spark):
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
    assert new_scratch_path(spark, "a").startswith(get_shared_folder(spark))
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(ClusterWithoutCheckpointDir())
