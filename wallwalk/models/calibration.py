"""Fit each robot's linear IR calibration ``ir = cal_a + cal_b * true_cm`` to bench measurements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.numeric import finite
from wallwalk.functions.records import DEFAULT_CAL_A, DEFAULT_CAL_B
from wallwalk.operators.joins import join_facts
from wallwalk.session import materialize


def filter_valid_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(finite("true_cm", "ir") & (F.col("ir") >= 0))


def has_two_distances() -> Column:
    return F.min("true_cm") < F.max("true_cm")


def residual() -> Column:
    return F.col("ir") - (F.col("cal_a") + F.col("cal_b") * F.col("true_cm"))


def aggregate_per_line(
    samples: DataFrame, lines: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each calibration in ``lines`` with ``aggregates`` computed over its robot's samples."""
    # Materialize the lines: recomputing them after executor loss could change a coefficient's last digit
    # and split one robot into multiple groups.
    joined = join_facts(samples, materialize(lines), "robot_id")
    # Group by a struct: with the plain join key, Spark would keep a skewed robot in one task to avoid a shuffle.
    line_struct = F.struct(*lines.columns).alias("line")
    return (
        joined.groupBy(line_struct).agg(*aggregates).select("line.*", "*").drop("line")
    )


def validate_calibration_lines(lines: DataFrame) -> DataFrame:
    """Cast external calibrations to the fit's column types, deduplicate them and add ``fitted``.

    Raises ``ValueError`` if a robot has conflicting calibrations.
    """
    typed_lines = lines.selectExpr(
        "bigint(robot_id)", "double(cal_a)", "double(cal_b)"
    ).distinct()
    if duplicate := typed_lines.groupBy("robot_id").count().filter("count > 1").first():
        raise ValueError(f"robot {duplicate.robot_id} has several calibrations")
    return typed_lines.withColumn("fitted", finite("cal_a", "cal_b"))


def fit_least_squares(samples: DataFrame, robots: DataFrame) -> DataFrame:
    """Fit a least-squares calibration line for every robot.

    Robots without samples at two distinct distances get the default coefficients and ``fitted`` set to false.
    """
    valid_samples = filter_valid_samples(samples)
    lines = valid_samples.groupBy("robot_id").agg(
        F.when(has_two_distances(), F.regr_intercept("ir", "true_cm")).alias("cal_a"),
        F.when(has_two_distances(), F.regr_slope("ir", "true_cm")).alias("cal_b"),
    )
    # Compute residuals in a second pass: deriving them from the sums causes catastrophic cancellation for a close fit.
    fits = aggregate_per_line(
        valid_samples,
        lines,
        F.count("*").alias("n"),
        F.sqrt(F.avg(residual() ** 2)).alias("rmse"),
    )
    return (
        robots.select("robot_id")
        .join(fits, "robot_id", "left")
        .select(
            "robot_id",
            "n",
            F.isnotnull("cal_b").alias("fitted"),
            "cal_a",
            "cal_b",
            "rmse",
        )
        .fillna({"n": 0, "cal_a": DEFAULT_CAL_A, "cal_b": DEFAULT_CAL_B})
    )
