import datetime
import math

import pytest
from pyspark.sql import functions as F

from wallwalk.functions.classes import (
    BUMP,
    WALL,
    bump_class,
    ir_class,
    surface_label,
    wall_class,
)
from wallwalk.functions.clock import utc_date, utc_month, utc_week
from wallwalk.functions.geometry import angle_between, pose_or_origin
from wallwalk.functions.numeric import clamp, finite, floor_div, known, round_half_even
from wallwalk.functions.records import centimetres, channel
from wallwalk.operators.grid import create_literal_df
from wallwalk.session import overridden

VERY_CLOSE, CLOSE, MODERATE, FAR = WALL.values


def apply_column_function(spark, function, inputs, sql_type="double"):
    df = create_literal_df(spark, [(value,) for value in inputs], f"value {sql_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "inputs", "expected"),
    [
        (
            wall_class,
            [-5, 499.99, 500, 1500, 1500.01],
            [VERY_CLOSE, VERY_CLOSE, CLOSE, CLOSE, MODERATE],
        ),
        (
            wall_class,
            [3000, 3000.01, math.inf, math.nan, None],
            [MODERATE, FAR, FAR, None, None],
        ),
        (
            ir_class,
            [-1, 0, 499, 500, 1500, 1501, math.nan],
            [None, "Low", "Low", "Medium", "Medium", "High", None],
        ),
        (bump_class, [0, 1, 2, 3], list(BUMP.values)),
        (centimetres, [500, 725, 2300, None], [10, 8.5, -2, None]),
        (round_half_even, [1 / 8, 3 / 8, 2 / 3, None], [0.12, 0.38, 0.67, None]),
        (known, [1, math.inf, math.nan, None], [True, True, False, False]),
        (finite, [1, -math.inf, math.nan, None], [True, False, False, False]),
        (lambda value: clamp(value, -5, 5), [-6, 2, 6, None], [-5, 2, 5, None]),
        (
            lambda heading: angle_between(heading, 1.0),
            [359, 181, 725, -10],
            [2, 180, 4, 11],
        ),
    ],
)
def test_column_functions_handle_boundary_values(spark, function, inputs, expected):
    assert apply_column_function(spark, function, inputs) == expected


def test_floor_division_is_exact_and_rounds_down(spark):
    inputs = [-11, -10, -1, 0, 9, 2**62 + 9]
    assert apply_column_function(
        spark, lambda value: floor_div(value, 10), inputs, "bigint"
    ) == [value // 10 for value in inputs]


def test_surface_label_lowercases_and_trims(spark):
    assert apply_column_function(
        spark, surface_label, [" BÉTON ", "  ", None], "string"
    ) == ["béton", None, None]


def test_channel_selects_by_literal_name_or_column(spark):
    rows = [
        ([10, 20, 30, 40], "front"),
        ([7], "right"),
        ([], "left"),
        (None, "left"),
        ([1, 2, 3], "up"),
    ]
    df = create_literal_df(spark, rows, "sensors array<bigint>, side string")
    result = df.select(
        channel("left"), channel("front"), channel("right"), channel(F.col("side"))
    ).collect()
    assert result == [
        (10, 30, 40, 30),
        (7, None, 7, 7),
        (None,) * 4,
        (None,) * 4,
        (1, 3, 3, None),
    ]


def test_pose_defaults_to_origin_when_any_field_is_missing(spark):
    poses = [
        {"x": 3, "y": 4, "heading": 90},
        {"x": 3, "heading": 90},
        {"x": 3, "y": 4, "heading": math.nan},
        None,
    ]
    result = apply_column_function(
        spark, pose_or_origin, poses, "struct<x: double, y: double, heading: double>"
    )
    assert result == [(3, 4, 90), (0, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_utc_date_functions_ignore_session_time_zone(spark):
    timestamp = F.lit("2025-08-31T23:30:00Z").cast("timestamp")
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = (
            spark.range(1)
            .select(utc_date(timestamp), utc_week(timestamp), utc_month(timestamp))
            .first()
        )
    assert list(dates) == [datetime.date(2025, 8, day) for day in (31, 25, 1)]
