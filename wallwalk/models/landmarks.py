"""Find door landmarks by clustering sightings across the runs of each corridor."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.geometry import grid_cell_columns
from wallwalk.operators.joins import join_facts
from wallwalk.session import materialize

CELL_MM = 200.0

# A cell is dense if it has at least MIN_SIGHTINGS sightings and at least 1 / MAX_DENSE_CELLS of its corridor's total.
# This caps each corridor at MAX_DENSE_CELLS dense cells, regardless of the number of runs.
MIN_SIGHTINGS = 2
MAX_DENSE_CELLS = 100

_CELL_KEYS = ["corridor_id", "cell_x", "cell_y"]


def get_run_corridors(runs: DataFrame) -> DataFrame:
    return runs.filter(F.isnotnull("corridor_id")).select("run_id", "corridor_id")


def cluster_sightings(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Cluster sightings that have a position into sites: 8-connected components of dense grid cells.

    Returns one row per run and dense cell, with the sighting count ``n``, the coordinate sums, and the
    site's smallest cell as ``site_x`` and ``site_y``.
    """
    run_cell_stats = materialize(
        sightings.filter(F.isnotnull("x"))
        .withColumns(grid_cell_columns(CELL_MM))
        .groupBy("run_id", "cell_x", "cell_y")
        .agg(
            F.count("*").alias("n"),
            F.sum("x").alias("sum_x"),
            F.sum("y").alias("sum_y"),
        )
        .join(get_run_corridors(runs), "run_id")
    )
    corridor_totals = run_cell_stats.groupBy("corridor_id").agg(
        F.sum("n").alias("total")
    )
    n = F.col("n")
    sites = (
        join_facts(
            run_cell_stats.groupBy(*_CELL_KEYS).agg(F.sum(n).alias("n")),
            corridor_totals,
            "corridor_id",
        )
        .filter((n >= MIN_SIGHTINGS) & (n * MAX_DENSE_CELLS >= F.col("total")))
        .select(*_CELL_KEYS)
        .groupBy("corridor_id")
        .applyInArrow(
            _label_connected_components,
            "corridor_id bigint, cell_x bigint, cell_y bigint, site_x bigint, site_y bigint",
        )
    )
    return run_cell_stats.join(sites, _CELL_KEYS)


def _label_connected_components(cells: pa.Table) -> pa.Table:
    """Label each of a corridor's dense cells with the smallest cell in its connected component."""
    cells = cells.sort_by([("cell_x", "ascending"), ("cell_y", "ascending")])
    x, y = (cells[name].to_numpy().astype(object) for name in ("cell_x", "cell_y"))
    connected = (abs(x[:, None] - x) <= 1) & (abs(y[:, None] - y) <= 1)
    for _ in range(len(cells).bit_length()):
        connected = connected @ connected
    root_cells = cells.take(connected.argmax(axis=1))
    return cells.append_column("site_x", root_cells["cell_x"]).append_column(
        "site_y", root_cells["cell_y"]
    )


def find_landmarks(doors: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per door site with its cell, detection and run counts and its mean position."""
    return (
        cluster_sightings(doors, runs)
        .groupBy("corridor_id", "site_x", "site_y")
        .agg(
            F.count_distinct("cell_x", "cell_y").alias("cells"),
            F.sum("n").alias("detections"),
            F.count_distinct("run_id").alias("n_runs"),
            *((F.sum(f"sum_{axis}") / F.sum("n")).alias(axis) for axis in ("x", "y")),
        )
        .withColumnsRenamed({"site_x": "cell_x", "site_y": "cell_y"})
    )
