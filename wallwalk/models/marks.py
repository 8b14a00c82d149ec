"""Training on marks: manually labelled intervals in which the robot was beside a door."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.models.cpts import laplace
from wallwalk.operators.detection import door_score, score_doors
from wallwalk.operators.grid import complete_grid
from wallwalk.operators.intervals import flag_covered

# One run in this many is held out from training.
TEST_SPLIT_MODULUS = 5


def filter_valid_marks(marks: DataFrame) -> DataFrame:
    return marks.filter("start_us <= end_us")


def get_marked_runs(marks: DataFrame) -> DataFrame:
    return filter_valid_marks(marks).select("run_id").distinct()


def train_test_split_column() -> Column:
    """Assign each run to the train or test split. Splitting by run avoids leakage between its correlated rows."""
    return F.when(F.col("run_id") % TEST_SPLIT_MODULUS == 0, "test").otherwise("train")


def fit_detector_scores(readings: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the estimated door probability and the fixed score for each combination of detector features."""
    bump_category = (
        F.when(F.col("b2"), "quick").when(F.col("b1"), "some").otherwise("none")
    )
    counts = (
        flag_covered(
            score_doors(readings),
            filter_valid_marks(marks),
            "beside_door",
            drawn_from=readings,
        )
        .groupBy("run_id", "jump", bump_category.alias("bumps"))
        .agg(F.count("*").alias("total"), F.count_if("beside_door").alias("n"))
        .join(get_marked_runs(marks), "run_id", "left_semi")
        .groupBy("jump", "bumps")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    )
    count_grid = complete_grid(
        counts,
        {"jump": [False, True], "bumps": ["none", "some", "quick"]},
        zero=["total", "n"],
    )
    fixed_score = door_score(
        F.col("jump"), F.col("bumps") != "none", F.col("bumps") == "quick"
    )
    return count_grid.withColumns(
        {"p": laplace(F.col("n"), F.col("total"), 2), "fixed_score": fixed_score}
    )
