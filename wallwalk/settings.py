"""Configuration shared by the batch and streaming jobs. Defaults match the values used on the robots."""

import math
from dataclasses import dataclass

from wallwalk.functions.clock import MAX_DELAY_S, seconds_to_micros
from wallwalk.functions.records import DEFAULT_CAL_A, DEFAULT_CAL_B

# Door scores: no jump, a jump alone, a jump after any bump, a jump after two quick bumps.
SCORE_NO_JUMP = 0.1
SCORE_JUMP = 0.6
SCORE_JUMP_AND_BUMP = 0.85
SCORE_JUMP_AND_QUICK_BUMPS = 0.95


@dataclass(frozen=True)
class Detector:
    """Settings for detecting doors from jumps in the right IR channel, corroborated by right bumper hits."""

    jump_threshold: float = 20.0
    min_score: float = SCORE_JUMP
    cooldown_s: float = 5.0
    quick_bumps_s: float = 2.0

    def __post_init__(self) -> None:
        if self.cooldown_s < 0 or self.quick_bumps_s < 0:
            raise ValueError(
                "the cooldown and the time between quick bumps must not be negative"
            )

    @property
    def spacing_us(self) -> int:
        """Minimum interval between two doors in microseconds, strictly greater than the cooldown."""
        return seconds_to_micros(self.cooldown_s) + 1


@dataclass(frozen=True)
class Collector:
    """Settings for converting raw records into a telemetry log."""

    run_limit_s: float = 60.0
    tick_s: float = 0.5
    front_every_s: float = 5.0

    def __post_init__(self) -> None:
        if (
            seconds_to_micros(self.tick_s) < 1
            or seconds_to_micros(self.front_every_s) < 1
        ):
            raise ValueError(
                "the times between ticks and between front samples must be positive"
            )


@dataclass(frozen=True)
class Mission:
    """Settings for the two-leg mission: out along the right wall, back along the left, counting doors by collision."""

    doors_per_leg: int = 3
    door_gap_s: float = 20.0
    quiet_s: float = 8.0
    recovery_s: float = 1.0

    def __post_init__(self) -> None:
        if (
            self.doors_per_leg < 1
            or self.door_gap_s < 0
            or seconds_to_micros(self.quiet_s) < 1
        ):
            raise ValueError(
                "a leg needs at least one door, a door gap of 0 or more and a positive quiet time"
            )

    @property
    def spacing_us(self) -> int:
        """Minimum interval between two doors in microseconds, strictly greater than the door gap."""
        return seconds_to_micros(self.door_gap_s) + 1

    @property
    def quiet_us(self) -> int:
        return seconds_to_micros(self.quiet_s)


@dataclass(frozen=True)
class ProportionalControlConfig:
    """Settings for the collector's wall-following controller. Distances are in raw IR units and speeds in mm/s."""

    target: float = 50.0
    kp: float = 0.8
    max_correction: float = 50.0
    base_speed: float = 100.0
    min_speed: float = 0.0
    max_speed: float = 200.0


@dataclass(frozen=True)
class PidControl:
    """Settings for the two-leg mission's wall follower. Distances are ``(ir - cal_a) / cal_b`` cm; speeds are cm/s."""

    target_cm: float = 8.5
    kp: float = 0.4
    ki: float = 0.02
    kd: float = 0.1
    step_s: float = 0.1
    max_correction: float = 5.0
    base_speed: float = 5.0
    min_speed: float = 1.0
    max_speed: float = 15.0
    cal_a: float = DEFAULT_CAL_A
    cal_b: float = DEFAULT_CAL_B

    def __post_init__(self) -> None:
        if self.step_s <= 0:
            raise ValueError("the controller's step must be positive")


@dataclass(frozen=True)
class Intake:
    """Ingestion settings for streaming jobs.

    - ``batch_mb`` caps the micro-batch size. If 0, it scales with the cluster at 64 MB per task, up to 256 MB.
    - A record is *late* if it was received more than ``max_delay_s`` after its event time. This depends only on the
      record, so results are independent of micro-batch boundaries.
    - ``disorder_s`` is how far a file may lag behind newer ones, e.g. with multiple writers. A record that arrives
      too far out of order is *lagging*. Late and lagging records are quarantined.
    - ``forget_after_s`` is the state timeout: a run's state is retained through inactivity up to this long.
    """

    batch_mb: float = 0.0
    max_delay_s: float = MAX_DELAY_S
    disorder_s: float = 0.0
    forget_after_s: float = math.inf

    def __post_init__(self) -> None:
        if (
            min(self.batch_mb, self.max_delay_s, self.disorder_s, self.forget_after_s)
            < 0
        ):
            raise ValueError(
                "the batch size and the times of a feed must not be negative"
            )
