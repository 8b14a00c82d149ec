"""Reports for comparing and tuning the IR and collision door detectors."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.clock import seconds_to_micros
from wallwalk.functions.numeric import floor_div
from wallwalk.functions.records import CHANNELS, valid_channel, is_kind, is_right_bump
from wallwalk.models.marks import get_marked_runs, filter_valid_marks
from wallwalk.operators.cleaning import count_records, select_deduplicated
from wallwalk.operators.cooldown import MIN_SPACINGS_PER_SLICE, debounce
from wallwalk.operators.detection import (
    extract_door_evidence,
    door_score,
    find_collision_doors,
    find_ir_doors,
    is_jump,
)
from wallwalk.operators.grid import (
    complete_grid,
    explode_literal_rows,
    create_literal_df,
)
from wallwalk.operators.joins import join_facts
from wallwalk.operators.running import running_max, running_min, with_running_aggregates
from wallwalk.operators.slices import Order
from wallwalk.session import materialize, run_concurrently
from wallwalk.settings import Detector

DETECTORS = ("ir", "collision")


def union_detected_doors(readings: DataFrame) -> DataFrame:
    """Union the doors from both detectors, returning ``run_id``, ``seq``, ``t_us`` and ``detector``."""
    detections = run_concurrently(
        readings.sparkSession,
        lambda: find_ir_doors(readings),
        lambda: find_collision_doors(readings),
    )
    ir_doors, collision_doors = (
        doors.select("run_id", "seq", "t_us", F.lit(name).alias("detector"))
        for name, doors in zip(DETECTORS, detections)
    )
    return ir_doors.unionByName(collision_doors)


def _is_detector(detector: str) -> Column:
    return F.col("detector") == detector


def _door_count_columns() -> list[Column]:
    return [F.count_if(_is_detector(name)).alias(f"{name}_doors") for name in DETECTORS]


def summarize_runs(readings: DataFrame) -> DataFrame:
    """Summarize each run's length, collision counts and door count per detector."""
    count_conditions = {
        "records": F.lit(True),
        "collisions": is_kind("bump"),
        "right_bumps": is_right_bump(),
    }
    return (
        count_records(readings, count_conditions, largest={"last_t_us": "t_us"})
        .select("run_id", "records", "last_t_us", "collisions", "right_bumps")
        .join(
            union_detected_doors(readings)
            .groupBy("run_id")
            .agg(*_door_count_columns()),
            "run_id",
            "left",
        )
        .fillna(0)
    )


def compute_final_totals(readings: DataFrame, doors: DataFrame) -> DataFrame:
    """Compute the ``bumps`` and ``doors`` totals that the collector reports at the end of each run."""
    door_counts = doors.groupBy("run_id").agg(F.count("*").alias("doors"))
    return (
        count_records(readings, {"bumps": is_right_bump()})
        .join(door_counts, "run_id", "left")
        .fillna(0)
    )


def measure_agreement(readings: DataFrame, within_s: float = 5.0) -> DataFrame:
    """Count, per run and detector, the doors that the other detector confirms within ``within_s`` seconds."""
    t_us = F.col("t_us")
    tolerance_us = seconds_to_micros(within_s)
    neighbour_times = {}
    for name in DETECTORS:
        neighbour_times[f"last_{name}"] = running_max(F.when(_is_detector(name), t_us))
        neighbour_times[f"next_{name}"] = running_min(
            F.when(_is_detector(name), t_us), backward=True
        )
    confirmed_counts = [
        F.count_if(
            _is_detector(name)
            & (
                F.least(t_us - F.col(f"last_{other}"), F.col(f"next_{other}") - t_us)
                <= tolerance_us
            )
        ).alias(f"{name}_confirmed")
        for name, other in itertools.permutations(DETECTORS)
    ]
    doors = with_running_aggregates(
        materialize(union_detected_doors(readings)), neighbour_times
    )
    return (
        readings.select("run_id")
        .distinct()
        .join(
            doors.groupBy("run_id").agg(*_door_count_columns(), *confirmed_counts),
            "run_id",
            "left",
        )
        .fillna(0)
        .withColumn(
            "agreement",
            F.expr(
                "try_divide(ir_confirmed + collision_confirmed, ir_doors + collision_doors)"
            ),
        )
    )


def measure_accuracy(
    readings: DataFrame, marks: DataFrame, slack_s: float = 1.0
) -> DataFrame:
    """Compute each detector's precision and recall on marked runs, padding each mark by ``slack_s`` on both sides."""
    slack_us = seconds_to_micros(slack_s)
    t_us = F.col("t_us")
    is_door = F.col("is_door")
    doors = join_facts(
        union_detected_doors(readings), get_marked_runs(marks), "run_id", "left_semi"
    ).select("run_id", "t_us", F.lit(True).alias("is_door"), "detector")
    mark_intervals = join_facts(
        filter_valid_marks(marks),
        readings.select("run_id").distinct(),
        "run_id",
        "left_semi",
    ).select(
        "run_id",
        (F.col("start_us") - slack_us).alias("t_us"),
        (F.col("end_us") + slack_us).alias("end_us"),
        F.lit(False).alias("is_door"),
        F.explode(F.lit(list(DETECTORS))).alias("detector"),
    )
    timeline = with_running_aggregates(
        materialize(doors.unionByName(mark_intervals, allowMissingColumns=True)),
        {
            "marked_until": running_max(F.col("end_us")),
            "next_door": running_min(F.when(is_door, t_us), backward=True),
        },
        Order(keys=("run_id", "detector"), ties=("is_door",)),
    )
    counts = timeline.groupBy("detector").agg(
        F.count_if(is_door).alias("detections"),
        F.count_if(is_door & (t_us <= F.col("marked_until"))).alias("hits"),
        F.count_if(~is_door).alias("marks"),
        F.count_if(F.col("next_door") <= F.col("end_us")).alias("marks_found"),
    )
    return complete_grid(
        counts, {"detector": DETECTORS}, zero=counts.columns[1:]
    ).withColumns(
        {
            "hit_share": F.try_divide("hits", "detections"),
            "found_share": F.try_divide("marks_found", "marks"),
        }
    )


def sweep_settings(
    readings: DataFrame,
    jump_thresholds: Sequence[int] = (10, 20, 50, 200),
    min_scores: Sequence[float] = (0.6, 0.85, 0.95),
    cooldowns_s: Sequence[int] = (2, 5, 10),
) -> DataFrame:
    """Count candidates and doors for every combination of settings, extracting the door evidence only once."""
    param_grid = [
        (
            setting_id,
            threshold,
            min_score,
            cooldown,
            Detector(cooldown_s=cooldown).spacing_us,
        )
        for setting_id, (threshold, min_score, cooldown) in enumerate(
            itertools.product(jump_thresholds, min_scores, cooldowns_s)
        )
    ]
    schema = "setting int, jump_threshold int, min_score double, cooldown_s int, spacing_us bigint"

    def is_candidate(threshold: Column | int, min_score: Column | float) -> Column:
        return (
            door_score(is_jump(F.col("rise"), threshold), F.col("b1"), F.col("b2"))
            >= min_score
        )

    evidence = extract_door_evidence(readings).filter(
        is_candidate(min(jump_thresholds), min(min_scores))
    )
    candidates = (
        materialize(evidence.select("run_id", "seq", "t_us", "rise", "b1", "b2"))
        .select("*", explode_literal_rows(param_grid, schema))
        .filter(is_candidate(F.col("jump_threshold"), F.col("min_score")))
        .select("run_id", "setting", "seq", "t_us", "spacing_us")
    )
    order = Order(
        keys=("run_id", "setting"),
        least_width=MIN_SPACINGS_PER_SLICE * seconds_to_micros(max(cooldowns_s)),
    )
    door_counts = (
        debounce(candidates, F.col("spacing_us"), "door_no", order)
        .groupBy("setting")
        .agg(
            F.count("*").alias("doors"),
            F.count_if(F.col("door_no") == 1).alias("runs_with_doors"),
        )
    )
    return (
        create_literal_df(readings.sparkSession, param_grid, schema)
        .join(
            candidates.groupBy("setting").agg(F.count("*").alias("candidates")),
            "setting",
            "left",
        )
        .join(door_counts, "setting", "left")
        .drop("setting", "spacing_us")
        .fillna(0)
    )


def profile_ir_around_doors(
    readings: DataFrame, doors: DataFrame, slots: int = 10, slot_s: float = 0.5
) -> DataFrame:
    """Aggregate the IR channels over ``slots`` time slots before and after each door, across all runs.

    Records are joined to doors on a time bucket. Debounced doors are far apart, so each record matches at most a few.
    """
    slot_us = seconds_to_micros(slot_s)
    half_window_us = slots * slot_us
    first_bucket = floor_div(F.col("t_us") - half_window_us, 2 * half_window_us)
    door_buckets = doors.select(
        "run_id",
        F.col("t_us").alias("door_us"),
        F.explode(F.array(first_bucket, first_bucket + 1)).alias("bucket"),
    )
    records = readings.filter(is_kind("ir")).select(
        "run_id",
        "seq",
        "t_us",
        floor_div(F.col("t_us"), 2 * half_window_us).alias("bucket"),
        *(valid_channel(side).alias(side) for side in CHANNELS),
    )
    nearby_records = (
        records.join(door_buckets, ["run_id", "bucket"])
        .withColumn(
            "slot", floor_div(F.col("t_us") - F.col("door_us"), slot_us).cast("int")
        )
        .filter(F.col("slot").between(-slots, slots - 1))
    )
    profile = (
        select_deduplicated(nearby_records, "door_us", "slot", *CHANNELS)
        .unpivot("slot", list(CHANNELS), "channel", "ir")
        .groupBy("channel", "slot")
        .agg(
            F.count("ir").alias("n"),
            F.avg("ir").alias("mean_ir"),
            F.max("ir").alias("max_ir"),
        )
    )
    return complete_grid(
        profile, {"channel": list(CHANNELS), "slot": range(-slots, slots)}, zero=["n"]
    )
