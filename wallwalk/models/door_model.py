"""A classifier that predicts whether a robot is beside a door from its current and past signals.

Each signal is discretized into a few bins, which are one-hot encoded for a logistic regression. Readings with the
same bins have identical features, so Spark counts them in one pass and the counts serve as sample weights. This
uses every training row and makes the fit independent of the input partitioning.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wallwalk.functions.classes import BinEdge, discretize
from wallwalk.functions.clock import US_PER_SECOND
from wallwalk.functions.records import valid_channel, is_kind, wall_side_channel
from wallwalk.models.marks import (
    fit_detector_scores,
    get_marked_runs,
    train_test_split_column,
    filter_valid_marks,
)
from wallwalk.operators.intervals import flag_covered
from wallwalk.operators.joins import join_facts
from wallwalk.operators.running import previous, running_max, with_running_aggregates

# Bin edges for each signal. Null values get a separate bin.
SIGNAL_BIN_EDGES = {
    "side": (50, 150, 400, 800, 1500),
    "side_change": (-200, -20, 20, 200),
    "front": (10, 40, 100),
    "since_collision_s": (0.5, 1, 2, 3, 4, 6, 10),
    "since_front_echo_s": (1, 2, 4, 8),
}
_FRONT_ECHO_THRESHOLD = 30


def _bin_signal(signal: Column, edges: tuple[float, ...]) -> Column:
    bin_index = discretize(
        signal,
        [BinEdge(edge, closed=False) for edge in edges],
        range(1, len(edges) + 2),
    )
    return F.coalesce(bin_index, F.lit(0)).cast("tinyint")


def extract_door_signals(readings: DataFrame) -> DataFrame:
    """Return the binned signals for each IR record, computed within its run without lookahead."""
    t_us, is_ir = F.col("t_us"), F.col("is_ir")
    records = readings.filter(is_kind("ir", "bump")).select(
        "run_id",
        "seq",
        "t_us",
        is_kind("ir").alias("is_ir"),
        F.when(is_kind("ir"), wall_side_channel()).alias("side"),
        F.when(is_kind("ir"), valid_channel("front")).alias("front"),
    )
    running_aggregates = {
        "side_before": previous(F.col("side")),
        "collided_us": running_max(F.when(~is_ir, t_us)),
        "echoed_us": running_max(F.when(F.col("front") >= _FRONT_ECHO_THRESHOLD, t_us)),
    }
    signals = {
        "side": F.coalesce("side", "side_before"),
        "side_change": F.col("side") - F.col("side_before"),
        "front": F.col("front"),
        "since_collision_s": (t_us - F.col("collided_us")) / US_PER_SECOND,
        "since_front_echo_s": (t_us - F.col("echoed_us")) / US_PER_SECOND,
    }
    binned_signals = (
        _bin_signal(signals[name], edges).alias(name)
        for name, edges in SIGNAL_BIN_EDGES.items()
    )
    return (
        with_running_aggregates(records, running_aggregates, drop_repeats=True)
        .filter(is_ir)
        .select("run_id", "seq", "t_us", *binned_signals)
    )


def build_labelled_signals(readings: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the signals with ``split`` and ``label``. Runs without marks have no ground truth and get a null label."""
    flagged = flag_covered(
        extract_door_signals(readings),
        filter_valid_marks(marks),
        "label",
        drawn_from=readings,
    )
    return (
        join_facts(
            flagged,
            get_marked_runs(marks).withColumn("split", train_test_split_column()),
            "run_id",
            "left",
        )
        .withColumn("label", F.when(F.isnotnull("split"), F.col("label")))
        .fillna("unmarked", ["split"])
    )


def _with_feature_vector(binned_signals: DataFrame) -> DataFrame:
    indicators = (
        f"double({name} = {bin_index})"
        for name, edges in SIGNAL_BIN_EDGES.items()
        for bin_index in range(len(edges) + 2)
    )
    return binned_signals.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(indicators)})"))
    )


def count_examples(labelled_signals: DataFrame) -> DataFrame:
    """Count rows per split, label and bin combination. There are about 11,000 possible bin combinations."""
    return labelled_signals.groupBy("split", "label", *SIGNAL_BIN_EDGES).count()


def train_door_model(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model on the training split, or return ``None`` if it does not contain both labels."""
    training = examples.filter("split = 'train'").select(
        F.col("label").cast("double"), *SIGNAL_BIN_EDGES, "count"
    )
    if training.select("label").distinct().count() < 2:
        return None
    regression = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=25, tol=1e-4
    )
    return regression.fit(
        _with_feature_vector(
            training.coalesce(1).sortWithinPartitions("label", *SIGNAL_BIN_EDGES)
        )
    )


def score_levels(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Predict ``p_door`` for every observed bin combination.

    Without a model, fall back to the only label in the training split, or 0.5 if the split is empty.
    """
    bin_combinations = examples.select(*SIGNAL_BIN_EDGES).distinct()
    if model is None:
        label = (
            examples.filter("split = 'train'")
            .agg(F.max("label").cast("double"))
            .scalar()
        )
        return bin_combinations.withColumn("p_door", F.coalesce(label, F.lit(0.5)))
    scored = model.transform(_with_feature_vector(bin_combinations))
    return scored.select(
        *SIGNAL_BIN_EDGES, vector_to_array(F.col("probability"))[1].alias("p_door")
    )


def with_door_probability(signals: DataFrame, scored_bins: DataFrame) -> DataFrame:
    return signals.join(F.broadcast(scored_bins), list(SIGNAL_BIN_EDGES))


def count_fixed_scores(readings: DataFrame, marks: DataFrame) -> DataFrame:
    """Compute the distribution of the detector's fixed scores on the test runs, as a baseline for the model."""
    return fit_detector_scores(
        readings.filter(train_test_split_column() == "test"), marks
    )


def compute_test_auc(scored_examples: DataFrame, fixed_scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC on the test runs for the model and for the detector's fixed scores."""
    model_counts = scored_examples.filter("split = 'test'").selectExpr(
        "'model' AS method",
        "p_door AS score",
        "if(label, count, 0) AS doors",
        "if(label, 0, count) AS others",
    )
    baseline_counts = fixed_scores.selectExpr(
        "'fixed_scores' AS method",
        "fixed_score AS score",
        "n AS doors",
        "total - n AS others",
    )
    positives = F.col("doors")
    negatives = F.col("others")
    # Window partitions stay small: a method has at most one distinct score per bin combination.
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("method").orderBy("score"))
        - negatives / 2
    )
    return (
        model_counts.unionByName(baseline_counts)
        .groupBy("method", "score")
        .agg(
            F.sum(positives).cast("double").alias("doors"),
            F.sum(negatives).cast("double").alias("others"),
        )
        .withColumn("pairs_in_order", positives * negatives_below)
        .groupBy("method")
        .agg(
            F.try_divide(
                F.sum("pairs_in_order"), F.sum(positives) * F.sum(negatives)
            ).alias("auc")
        )
    )
