"""Correct odometry drift to align all runs of a corridor to a shared map.

Runs of a corridor start at the same point, so each run's drift is modelled as a rotation and a scaling about its
start. Doors that several runs detect from their collisions serve as alignment sites. The fit alternates two steps until
convergence: estimate each site's mean and covariance from its corrected sightings, then fit each run's correction to
that run's sightings.

The covariance matters because a robot can hit a door anywhere along its width: a sighting constrains the position
tightly across the corridor but only loosely along it. Corrections are regularized with a prior estimated from the
fleet's drift in excess of this noise, so noise is not mistaken for drift.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.geometry import grid_cell_columns
from wallwalk.functions.numeric import finite
from wallwalk.models.landmarks import CELL_MM, get_run_corridors
from wallwalk.operators.cleaning import select_deduplicated
from wallwalk.operators.grid import explode_literal_rows
from wallwalk.operators.joins import join_facts
from wallwalk.operators.odometry import interpolate_positions, extract_positions
from wallwalk.session import new_scratch_path, materialize
from wallwalk.sources.versions import stored

MIN_RUNS = 2
TOLERANCE_MM = 1.0
MAX_ITERATIONS = 40

# Regularize each site's variance with a pseudo-observation at this distance, so that a few sightings that agree by
# chance are not overweighted.
_RESIDUAL_SCALE_MM = 50.0
# Degrees of freedom of the Student's t weighting, which downweights mismatched sightings.
_STUDENT_T_DOF = 4
_MIN_DRIFT_VARIANCE = 1e-10

_CELL_KEYS = ["corridor_id", "cell_x", "cell_y"]
_SITE_KEYS = ["corridor_id", "site_x", "site_y"]


def _corrected_position_columns() -> dict[str, Column]:
    """Rotate and scale a position by multiplying it by the complex number ``re + i * im``."""
    return {
        "aligned_x": F.expr("re * x - im * y"),
        "aligned_y": F.expr("im * x + re * y"),
    }


def find_door_sightings(
    doors: DataFrame, readings: DataFrame, runs: DataFrame, min_runs: int = MIN_RUNS
) -> DataFrame:
    """Return each run's mean position at each site of its corridor observed by at least ``min_runs`` runs.

    Sites are assigned by two hill-climbing steps: each grid cell with doors moves to the adjacent cell (or itself)
    with the most runs in its neighbourhood. Cells are compared only with their neighbours, so a corridor can have any
    number of sites and outlier doors do not chain sites together.
    """
    door_positions = interpolate_positions(
        doors.select("run_id", "seq", "t_us"), readings
    ).filter(F.isnotnull("x"))
    visits = door_positions.withColumns(grid_cell_columns(CELL_MM)).groupBy(
        "run_id", "cell_x", "cell_y"
    )
    visits = visits.agg(
        F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y")
    )
    visits = materialize(join_facts(visits, get_run_corridors(runs), "run_id"))

    cell_run_count = F.count_if((F.col("dx") == 0) & (F.col("dy") == 0))
    rank = F.struct(
        F.count_distinct("run_id"), cell_run_count.alias("own_runs"), "cell_x", "cell_y"
    )
    ranked_cells = (
        _explode_to_neighbour_cells(visits)
        .groupBy(*_CELL_KEYS)
        .agg(rank.alias("rank"))
        .filter("rank.own_runs > 0")
    )
    best_neighbours = materialize(
        _explode_to_neighbour_cells(ranked_cells)
        .groupBy(*_CELL_KEYS)
        .agg(F.max("rank").alias("lead"))
    )
    for _ in range(2):
        next_cell_columns = {name: F.col("lead")[name] for name in ("cell_x", "cell_y")}
        visits = (
            join_facts(visits, best_neighbours, _CELL_KEYS)
            .withColumns(next_cell_columns)
            .drop("lead")
        )

    by_site = visits.withColumnsRenamed(dict(zip(_CELL_KEYS, _SITE_KEYS))).groupBy(
        "run_id", *_SITE_KEYS
    )
    sightings = materialize(
        by_site.agg(*((F.sum(axis) / F.sum("n")).alias(axis) for axis in ("x", "y")))
    )
    shared_sites = (
        sightings.groupBy(*_SITE_KEYS).count().filter(F.col("count") >= min_runs)
    )
    return join_facts(sightings, shared_sites, _SITE_KEYS, "left_semi")


def _explode_to_neighbour_cells(cells: DataFrame) -> DataFrame:
    """Replicate each row to its own cell and the eight neighbouring cells."""
    exploded = cells.select(
        "*",
        explode_literal_rows(
            itertools.product((-1, 0, 1), repeat=2), "dx bigint, dy bigint"
        ),
    )
    return exploded.withColumns(
        {"cell_x": F.try_add("cell_x", "dx"), "cell_y": F.try_add("cell_y", "dy")}
    )


def fit_corrections(
    sightings: DataFrame,
    tolerance_mm: float = TOLERANCE_MM,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit the correction ``re``, ``im`` for each run that shares a site with another, and count its shared sites.

    Residuals are the RMS distance between a run's sightings and their sites. The fit has ``converged`` once the RMS
    displacement of all sightings in one iteration is below ``tolerance_mm``.
    """
    if max_iterations < 1:
        raise ValueError("at least one iteration is needed")
    # Checkpointing would preserve Spark's size estimate, which is squared on each iteration. Writing a table resets it.
    scratch_dir = new_scratch_path(sightings.sparkSession, "alignment-steps")
    sightings = stored(sightings, f"{scratch_dir}/sightings")
    uncorrected = aligned = sightings.withColumns(
        {"aligned_x": F.col("x"), "aligned_y": F.col("y")}
    )
    for iteration in range(1, max_iterations + 1):
        corrections = _solve_normal_equations(
            stored(_build_normal_equations(aligned), f"{scratch_dir}/{iteration}")
        )
        shift = F.hypot(
            *(
                corrected - F.col(name)
                for name, corrected in _corrected_position_columns().items()
            )
        )
        rms_shift_mm = (
            join_facts(aligned, corrections, "run_id")
            .agg(F.sqrt(F.avg(shift**2)))
            .first()[0]
            or 0.0
        )
        aligned = join_facts(sightings, corrections, "run_id").select(
            *sightings.columns, "re", "im"
        )
        aligned = aligned.withColumns(_corrected_position_columns()).drop("re", "im")
        if rms_shift_mm < tolerance_mm:
            break
    return (
        corrections.join(
            _compute_rms_residuals(uncorrected, "residual_before_mm"), "run_id"
        )
        .join(_compute_rms_residuals(aligned, "residual_after_mm"), "run_id")
        .withColumns(
            {
                "iterations": F.lit(iteration),
                "converged": F.lit(rms_shift_mm < tolerance_mm),
            }
        )
    )


def _compute_rms_residuals(aligned: DataFrame, output_column: str) -> DataFrame:
    sites = aligned.groupBy(*_SITE_KEYS).agg(
        F.avg("aligned_x").alias("to_x"), F.avg("aligned_y").alias("to_y")
    )
    residual = F.expr("hypot(to_x - aligned_x, to_y - aligned_y)")
    return (
        join_facts(aligned, sites, _SITE_KEYS)
        .groupBy("run_id")
        .agg(F.sqrt(F.avg(residual**2)).alias(output_column))
    )


def _build_normal_equations(aligned: DataFrame) -> DataFrame:
    """Build each run's weighted least-squares system for a scale change ``s`` and a rotation ``r``."""
    regularization = _RESIDUAL_SCALE_MM**2 / F.count("*")
    sites = aligned.groupBy(*_SITE_KEYS).agg(
        F.avg("aligned_x").alias("to_x"),
        F.avg("aligned_y").alias("to_y"),
        (F.variance("aligned_x") + regularization).alias("var_x"),
        (F.variance("aligned_y") + regularization).alias("var_y"),
        F.covar_samp("aligned_x", "aligned_y").alias("cov"),
    )

    def mahalanobis_product(a: tuple[str, str], b: tuple[str, str]) -> Column:
        """Return the inner product of two vectors weighted by the site's inverse covariance."""
        (ax, ay), (bx, by) = a, b
        numerator = f"{ax} * {bx} * var_y - ({ax} * {by} + {ay} * {bx}) * cov + {ay} * {by} * var_x"
        return F.expr(f"({numerator}) / (var_x * var_y - cov * cov)")

    vectors = {"s": ("x", "y"), "r": ("(-y)", "x"), "d": ("(to_x - x)", "(to_y - y)")}
    residual = ("(to_x - aligned_x)", "(to_y - aligned_y)")
    weight = (_STUDENT_T_DOF + 2) / (
        _STUDENT_T_DOF + mahalanobis_product(residual, residual)
    )
    terms = {
        a + b: weight * mahalanobis_product(vectors[a], vectors[b])
        for a, b in ("ss", "sr", "rr", "sd", "rd")
    }
    return (
        join_facts(aligned, sites, _SITE_KEYS)
        .withColumns(terms)
        .filter(finite(*terms))
        .groupBy("run_id")
        .agg(
            *(F.sum(name).alias(name) for name in terms),
            *(F.sum(F.col(name) ** 2).alias(f"{name}_squares") for name in terms),
            F.count("*").alias("shared_sites"),
        )
    )


def _estimate_drift_variance(parameter: str) -> Column:
    """Estimate drift variance from cross terms only, since a run's sightings share its drift but not their noise."""
    information_column = parameter * 2

    def sum_cross_terms(term: str) -> Column:
        return F.sum(
            F.try_divide(
                F.col(term) ** 2 - F.col(f"{term}_squares"), information_column
            )
        )

    return F.try_divide(
        sum_cross_terms(f"{parameter}d"), sum_cross_terms(information_column)
    )


def _solve_normal_equations(equations: DataFrame) -> DataFrame:
    """Solve each run's system with a prior whose scale and rotation variances are estimated from all runs."""
    variances = equations.agg(
        _estimate_drift_variance("s"), _estimate_drift_variance("r")
    ).first()
    scale_variance, rotation_variance = (
        max(variance or 0.0, _MIN_DRIFT_VARIANCE) for variance in variances
    )
    ss = F.col("ss") + 1 / scale_variance
    rr = F.col("rr") + 1 / rotation_variance
    sr, sd, rd = F.col("sr"), F.col("sd"), F.col("rd")
    determinant = ss * rr - sr * sr
    re = 1 + (sd * rr - rd * sr) / determinant
    im = (rd * ss - sd * sr) / determinant
    return equations.select("run_id", re.alias("re"), im.alias("im"), "shared_sites")


def align_positions(
    readings: DataFrame, runs: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return each recorded position with its aligned coordinates. Runs with no shared sites are left uncorrected."""
    run_corrections = runs.select("run_id", "corridor_id").join(
        corrections, "run_id", "left"
    )
    return (
        join_facts(
            select_deduplicated(extract_positions(readings), "t_us", "x", "y"),
            run_corrections,
            "run_id",
            "left",
        )
        .fillna({"re": 1.0, "im": 0.0, "shared_sites": 0})
        .withColumns(
            {
                **_corrected_position_columns(),
                "scale": F.hypot("re", "im"),
                "rotation_degrees": F.degrees(F.atan2("im", "re")),
            }
        )
        .drop("re", "im")
    )
