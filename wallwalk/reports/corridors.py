"""Corridor-level reports across runs. Rows are pre-aggregated per run before the join with the runs table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallwalk.functions.clock import utc_week
from wallwalk.functions.geometry import grid_cell_columns, has_position
from wallwalk.functions.records import is_kind
from wallwalk.models.landmarks import get_run_corridors
from wallwalk.operators.cleaning import select_deduplicated
from wallwalk.operators.odometry import with_last_position, extract_positions

MAP_CELL_MM = 250.0
COVERAGE_CELL_MM = 10.0

# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_door_priors(features: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the fraction of door rows in each corridor. Runs without a corridor form a single group."""
    return (
        features.groupBy("run_id")
        .agg(F.count("*").alias("total"), F.count_if("door").alias("door_rows"))
        .join(runs.select("run_id", "corridor_id"), "run_id", "left")
        .groupBy("corridor_id")
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("total").alias("total"),
            F.sum("door_rows").alias("door_rows"),
        )
        .withColumn("prior", F.col("door_rows") / F.col("total"))
    )


def belief_grid(
    beliefs: DataFrame, runs: DataFrame, cell_mm: float = MAP_CELL_MM
) -> DataFrame:
    """Aggregate beliefs by corridor and grid cell, using only rows that have a ``belief`` and a position."""
    return (
        beliefs.filter(F.isnotnull("belief") & has_position())
        .withColumns(grid_cell_columns(cell_mm))
        .groupBy("run_id", "cell_x", "cell_y")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("belief").alias("sum_belief"),
            F.max("belief").alias("max_belief"),
        )
        .join(get_run_corridors(runs), "run_id")
        .groupBy("corridor_id", "cell_x", "cell_y")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_runs"),
            (F.sum("sum_belief") / F.sum("n_rows")).alias("mean_belief"),
            F.max("max_belief").alias("max_belief"),
        )
    )


def find_collision_hotspots(
    readings: DataFrame, runs: DataFrame, top_n: int = 5, cell_mm: float = MAP_CELL_MM
) -> DataFrame:
    """Return the ``top_n`` grid cells in each corridor, ranked by collision count."""
    collisions = with_last_position(
        select_deduplicated(readings.filter(is_kind("bump")), "t_us"), readings
    )
    rank_window = Window.partitionBy("corridor_id").orderBy(
        F.desc("collisions"), "cell_x", "cell_y"
    )
    return (
        collisions.filter(F.isnotnull("x"))
        .withColumns(grid_cell_columns(cell_mm))
        .groupBy("run_id", "cell_x", "cell_y")
        .count()
        .join(get_run_corridors(runs), "run_id")
        .groupBy("corridor_id", "cell_x", "cell_y")
        .agg(F.sum("count").alias("collisions"), F.count("*").alias("n_runs"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("corridor_id", "place", "cell_x", "cell_y", "collisions", "n_runs")
    )


def build_weekly_coverage_sketches(
    readings: DataFrame, runs: DataFrame, cell_mm: float = COVERAGE_CELL_MM
) -> DataFrame:
    """Compute the pose count and a HyperLogLog ``sketch`` of visited grid cells for each corridor and week."""
    cell_hash = F.xxhash64(*grid_cell_columns(cell_mm).values())
    return (
        select_deduplicated(
            extract_positions(readings),
            utc_week("ts").alias("week_start"),
            cell_hash.alias("cell"),
        )
        .groupBy("run_id", "week_start")
        .agg(
            F.count("*").alias("poses"),
            F.hll_sketch_agg("cell", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .join(get_run_corridors(runs), "run_id")
        .groupBy("corridor_id", "week_start")
        .agg(F.sum("poses").alias("poses"), F.hll_union_agg("sketch").alias("sketch"))
    )


def coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visited cells per corridor and week, plus an all-weeks rollup with a null ``week_start``."""
    grouped = sketches.groupingSets(
        [["corridor_id", "week_start"], ["corridor_id"]], "corridor_id", "week_start"
    )
    return grouped.agg(
        F.sum("poses").alias("poses"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cells"),
    )
