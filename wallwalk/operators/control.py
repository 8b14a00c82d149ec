"""Offline replay of the wall-following controllers on recorded readings. Nothing here controls a live robot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.numeric import clamp
from wallwalk.functions.records import centimetres, channel, is_kind
from wallwalk.functions.steering import pid_correction, wheel_speeds
from wallwalk.operators.activity import (
    activity_flags,
    activity_running_aggregates,
    flag_record_activity,
    extract_mission_events,
)
from wallwalk.operators.cooldown import debounce
from wallwalk.operators.joins import join_facts
from wallwalk.operators.legs import SIDES
from wallwalk.operators.running import (
    RunningAggregate,
    latest,
    previous,
    running_max,
    running_sum,
    with_running_aggregates,
)
from wallwalk.operators.slices import Order
from wallwalk.session import materialize
from wallwalk.settings import Mission, PidControl, ProportionalControlConfig

LEG_ORDER = Order(keys=("run_id", "leg"))


def audit_proportional(
    readings: DataFrame,
    control: ProportionalControlConfig = ProportionalControlConfig(),
) -> DataFrame:
    """Compute the proportional controller's output for each IR record. The correction is 0 until a distance is known."""
    ir_records = readings.filter(is_kind("ir")).select(
        "run_id", "seq", "t_us", channel("right").alias("distance")
    )
    forward_filled = with_running_aggregates(
        ir_records,
        {"distance": latest(F.col("distance").cast("double"))},
        drop_repeats=True,
    )
    raw_correction = F.coalesce(
        control.kp * (control.target - F.col("distance")), F.lit(0.0)
    )
    correction = clamp(raw_correction, -control.max_correction, control.max_correction)
    return forward_filled.select(
        "run_id",
        "seq",
        "distance",
        correction.alias("correction"),
        *wheel_speeds(correction, control),
        (correction != raw_correction).alias("saturated"),
    )


def wall_side_for_leg(leg: Column) -> Column:
    return F.element_at(F.lit(list(SIDES)), leg)


def select_wall_readings(
    readings: DataFrame, legs: DataFrame, mission: Mission, events: DataFrame
) -> DataFrame:
    """Select the wall-side IR values that the controller acts on: inside a leg, not paused and not recovering.

    Leg ends are unioned with the records as marker rows, which avoids a join on ``run_id``. The state carried
    between slices is computed from those markers and the output of :func:`extract_mission_events` only.
    """
    leg_ends = legs.filter("end_us IS NOT NULL").selectExpr(
        "run_id", "end_us AS t_us", "leg + 1 AS leg"
    )
    state_events = flag_record_activity(events).unionByName(
        leg_ends, allowMissingColumns=True
    )
    ir_values = readings.filter(is_kind("ir") & (F.col("t_us") >= 0))
    ir_values = ir_values.select(
        "run_id", "seq", "t_us", *(channel(side).alias(side) for side in SIDES)
    )
    timeline = ir_values.unionByName(
        state_events.filter("is_bump OR is_press OR leg IS NOT NULL"),
        allowMissingColumns=True,
    )
    aggregates = {**activity_running_aggregates(), "leg": running_max(F.col("leg"))}
    return (
        with_running_aggregates(
            timeline, aggregates, drop_repeats=True, outline=state_events
        )
        .withColumns({**activity_flags(mission), "leg": F.coalesce("leg", F.lit(1))})
        .filter("NOT (paused OR recovering)")
        .select(
            "run_id",
            "leg",
            "seq",
            "t_us",
            F.try_element_at(F.array(*SIDES), "leg").alias("ir"),
        )
        .filter(F.isnotnull("ir"))
    )


def average_pairs(ir_values: DataFrame, order: Order = LEG_ORDER) -> DataFrame:
    """Average non-overlapping pairs of ``ir`` values into numbered ticks, each with the second value's timestamp."""
    aggregates = {"_position": running_sum(F.lit(1)), "_first": previous(F.col("ir"))}
    return (
        with_running_aggregates(order.gathered(ir_values), aggregates, order)
        .filter(F.col("_position") % 2 == 0)
        .withColumns(
            {
                "tick_no": F.expr("_position div 2"),
                "ir": F.col("_first") / 2 + F.col("ir") / 2,
            }
        )
        .drop("_position", "_first")
    )


def find_control_ticks(
    readings: DataFrame,
    legs: DataFrame,
    mission: Mission = Mission(),
    events: DataFrame | None = None,
) -> DataFrame:
    """Return the numbered ticks of each leg. Pass ``events`` to reuse the output of :func:`extract_mission_events`."""
    return average_pairs(
        select_wall_readings(
            readings, legs, mission, events or extract_mission_events(readings)
        )
    ).select(
        "run_id",
        "leg",
        "tick_no",
        wall_side_for_leg(F.col("leg")).alias("side"),
        "seq",
        "t_us",
        "ir",
    )


def wall_error(ir: Column, control: PidControl) -> Column:
    return centimetres(ir, control.cal_a, control.cal_b) - control.target_cm


def audit_pid(
    ticks: DataFrame, control: PidControl = PidControl(), **also: RunningAggregate
) -> DataFrame:
    """Add the PID controller's output to control ticks. The integral and previous error reset on each leg.

    The calibration values in ``control`` may be columns of ``ticks``. Additional per-leg running aggregates given
    in ``also`` are computed in the same pass.
    """
    error = wall_error(F.col("ir"), control)
    aggregates = {
        "error_sum": running_sum(error),
        "previous_error": previous(error),
        **also,
    }
    return apply_pid(
        with_running_aggregates(materialize(ticks), aggregates, LEG_ORDER), control
    )


def apply_pid(ticks: DataFrame, control: PidControl) -> DataFrame:
    """Compute the PID controller's output for ticks that already have ``error_sum`` and ``previous_error``."""
    correction = pid_correction(
        wall_error(F.col("ir"), control),
        F.col("error_sum"),
        F.coalesce("previous_error", F.lit(0.0)),
        wall_side_for_leg(F.col("leg")),
        control,
    )
    distance = centimetres(F.col("ir"), control.cal_a, control.cal_b)
    return (
        ticks.withColumns({"distance_cm": distance, "correction": correction})
        .drop("error_sum", "previous_error")
        .select("*", *wheel_speeds(F.col("correction"), control))
    )


def trace_columns() -> list[Column | str]:
    side = wall_side_for_leg(F.col("leg")).alias("side")
    return [
        "run_id",
        "leg",
        "tick_no",
        side,
        "t_us",
        "distance_cm",
        "correction",
        "left_speed",
        "right_speed",
        "doors",
    ]


def find_leg_doors(
    events: DataFrame, legs: DataFrame, mission: Mission = Mission()
) -> DataFrame:
    """Return the collisions counted as doors, with their ``leg`` and its running ``doors`` count."""
    collisions = events.filter(is_kind("bump")).select("run_id", "seq", "t_us")
    candidates = join_facts(
        collisions, legs.select("run_id", "leg", "start_us", "end_us"), "run_id"
    )
    # The first leg also counts collisions timestamped before the start of the run.
    leg_collisions = candidates.filter(
        "(leg = 1 OR t_us >= start_us) AND (end_us IS NULL OR t_us < end_us)"
    )
    return debounce(
        leg_collisions.drop("start_us", "end_us"),
        mission.spacing_us,
        "doors",
        LEG_ORDER,
    )


def trace_control(
    readings: DataFrame,
    legs: DataFrame,
    mission: Mission = Mission(),
    control: PidControl = PidControl(),
    events: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return every control tick with its distance, PID correction, wheel speeds and the leg's running door count."""
    events = events or extract_mission_events(readings)
    ticks = average_pairs(select_wall_readings(readings, legs, mission, events))
    timeline = ticks.unionByName(
        find_leg_doors(events, legs, mission), allowMissingColumns=True
    )
    trace = audit_pid(timeline, control, doors=running_max(F.col("doors")))
    return (
        trace.filter(F.isnotnull("tick_no"))
        .fillna(0, ["doors"])
        .select(*trace_columns(), *keep)
    )
