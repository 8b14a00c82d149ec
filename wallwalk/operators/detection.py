"""Door detection in raw records, based on IR jumps or on collisions alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.clock import seconds_to_micros
from wallwalk.functions.records import channel, is_kind, is_right_bump
from wallwalk.operators.asof import asof_join
from wallwalk.operators.cleaning import select_deduplicated
from wallwalk.operators.cooldown import debounce
from wallwalk.operators.intervals import merge_intervals
from wallwalk.operators.running import latest, previous, with_running_aggregates
from wallwalk.operators.slices import RUN_ORDER
from wallwalk.settings import (
    SCORE_JUMP,
    SCORE_JUMP_AND_BUMP,
    SCORE_JUMP_AND_QUICK_BUMPS,
    SCORE_NO_JUMP,
    Detector,
    Mission,
)


def right_ir() -> Column:
    """Return the right IR value used by the detector, or null for records without one."""
    return F.when(is_kind("ir"), channel("right"))


def door_score(jump: Column, any_bump: Column, quick_bumps: Column) -> Column:
    return (
        F.when(jump & quick_bumps, SCORE_JUMP_AND_QUICK_BUMPS)
        .when(jump & any_bump, SCORE_JUMP_AND_BUMP)
        .when(jump, SCORE_JUMP)
        .otherwise(SCORE_NO_JUMP)
    )


def is_jump(rise: Column, threshold: Column | float) -> Column:
    return F.coalesce(rise > threshold, F.lit(False))


def right_bumps(
    readings: DataFrame, quick_bumps_s: float = Detector.quick_bumps_s
) -> DataFrame:
    """Return each right bumper hit, with ``quickly`` set if it is less than ``quick_bumps_s`` after the previous one."""
    bumps = RUN_ORDER.gathered(
        readings.filter(is_right_bump()).select("run_id", "seq", "t_us")
    )
    lagged = with_running_aggregates(
        bumps, {"_before": previous(F.col("t_us"))}, drop_repeats=True
    )
    is_quick = F.coalesce(
        F.col("t_us") - F.col("_before") < seconds_to_micros(quick_bumps_s),
        F.lit(False),
    )
    return lagged.select(*bumps.columns, is_quick.alias("quickly"))


def extract_door_evidence(
    readings: DataFrame, quick_bumps_s: float = Detector.quick_bumps_s
) -> DataFrame:
    """Return each right IR value with its ``rise`` since the previous one and the preceding bumper evidence.

    ``b1`` is true once the right bumper has been hit, and ``b2`` if its last two hits were less than
    ``quick_bumps_s`` apart. Neither flag expires over time.
    """
    ir_values = readings.filter(is_kind("ir")).select(
        "run_id", "seq", "t_us", channel("right").alias("ir")
    )
    records = ir_values.unionByName(
        right_bumps(readings, quick_bumps_s), allowMissingColumns=True
    )
    aggregates = {
        "previous_ir": previous(F.col("ir")),
        "quickly": latest(F.col("quickly")),
    }
    return (
        with_running_aggregates(
            RUN_ORDER.gathered(records), aggregates, drop_repeats=True
        )
        .filter(F.isnotnull("ir"))
        .select(
            *ir_values.columns,
            (F.col("ir") - F.col("previous_ir")).alias("rise"),
            F.isnotnull("quickly").alias("b1"),
            F.coalesce("quickly", F.lit(False)).alias("b2"),
        )
    )


def score_doors(readings: DataFrame, detector: Detector = Detector()) -> DataFrame:
    """Return each right IR value with its ``jump`` flag, bumper evidence and door ``score``."""
    jump = is_jump(F.col("rise"), detector.jump_threshold)
    score = door_score(jump, F.col("b1"), F.col("b2"))
    return extract_door_evidence(readings, detector.quick_bumps_s).select(
        "run_id",
        "seq",
        "t_us",
        "ir",
        jump.alias("jump"),
        "b1",
        "b2",
        score.alias("score"),
    )


def find_ir_doors(readings: DataFrame, detector: Detector = Detector()) -> DataFrame:
    """Return the readings that reach the minimum score and occur more than a cooldown after the previous door."""
    candidates = score_doors(readings, detector).filter(
        F.col("score") >= detector.min_score
    )
    doors = debounce(
        candidates.select("run_id", "seq", "t_us", "score"),
        detector.spacing_us,
        "door_no",
    )
    return doors.select("run_id", "door_no", "seq", "t_us", "score")


def find_collision_doors(
    readings: DataFrame, mission: Mission = Mission()
) -> DataFrame:
    """Return each run's first collision and every collision more than the door gap after the previous door."""
    collisions = readings.filter(is_kind("bump")).select("run_id", "seq", "t_us")
    return debounce(collisions, mission.spacing_us, "door_no").select(
        "run_id", "door_no", "seq", "t_us"
    )


def assign_collisions_to_doors(
    readings: DataFrame, mission: Mission = Mission()
) -> DataFrame:
    """Label every collision with its door number and whether it is that door's first collision."""
    doors = find_collision_doors(readings, mission).withColumn("door_seq", F.col("seq"))
    collisions = select_deduplicated(readings.filter(is_kind("bump")), "t_us")
    return asof_join(collisions, doors, ["door_seq", "door_no"]).select(
        "run_id",
        "seq",
        "t_us",
        (F.col("seq") == F.col("door_seq")).alias("new_door"),
        "door_no",
    )


def find_bursts(readings: DataFrame, mission: Mission = Mission()) -> DataFrame:
    """Sessionize collisions into bursts. A burst closes after the quiet period passes with no further collision."""
    quiet_intervals = select_deduplicated(
        readings.filter(is_kind("bump")),
        F.col("t_us").alias("start_us"),
        (F.col("t_us") + mission.quiet_us).alias("end_us"),
    )
    return merge_intervals(
        quiet_intervals, F.count("*").alias("collisions"), merge_touching=False
    ).select(
        "run_id",
        F.col("start_us").alias("first_us"),
        (F.col("end_us") - mission.quiet_us).alias("last_us"),
        "collisions",
        F.col("end_us").alias("closes_us"),
    )
