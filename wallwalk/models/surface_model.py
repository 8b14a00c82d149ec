"""Floor surface classification from a run's motion.

Soft floors reduce speed and hard floors cause heading jitter. Each run is aggregated to those two features, and a
Gaussian naive Bayes classifier, which trains in one pass, predicts the surface.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.classes import surface_label
from wallwalk.functions.clock import US_PER_SECOND
from wallwalk.functions.numeric import clamp, finite
from wallwalk.models.marks import train_test_split_column
from wallwalk.operators.odometry import compute_pose_steps

FEATURES = ("log_wobble", "speed_share")
MAX_SURFACES = 1000

# Larger heading changes are manoeuvres and lower speeds are stops. Neither is informative about the floor.
_MAX_WOBBLE_DEGREES = 15.0
_MIN_MOVING_MM_S = 10.0


def extract_run_features(telemetry: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per logged run with its features, its recorded surface as ``label`` and its ``split``."""
    step_seconds = F.col("step_us") / US_PER_SECOND
    is_cruising = (
        (F.col("turn") <= _MAX_WOBBLE_DEGREES) & (step_seconds > 0) & finite("step_mm")
    )
    is_moving = is_cruising & (F.col("step_mm") >= _MIN_MOVING_MM_S * step_seconds)
    motion_stats = (
        compute_pose_steps(telemetry)
        .groupBy("run_id")
        .agg(
            F.log(F.avg(F.when(is_cruising, F.col("turn"))) + 0.05).alias("log_wobble"),
            (
                F.sum(F.when(is_moving, F.col("step_mm")))
                / F.sum(F.when(is_moving, step_seconds))
            ).alias("real_speed"),
        )
    )
    label = surface_label(F.col("surface"))
    return (
        telemetry.select("run_id")
        .distinct()
        .join(motion_stats, "run_id", "left")
        .join(runs, "run_id", "left")
        .select(
            "run_id",
            F.when(label.isNull(), "unlabelled")
            .otherwise(train_test_split_column())
            .alias("split"),
            label.alias("label"),
            "log_wobble",
            clamp(F.try_divide("real_speed", "speed"), 0, 2).alias("speed_share"),
        )
    )


def train_surface_model(
    run_features: DataFrame, max_surfaces: int = MAX_SURFACES
) -> PipelineModel | None:
    """Return the fitted model, or ``None`` if there are no training runs.

    Surface labels are free text, so their cardinality grows with the fleet. To bound the model size, training uses
    only runs with the ``max_surfaces`` most frequent labels, breaking ties alphabetically.
    """
    if max_surfaces < 1:
        raise ValueError("max_surfaces must be positive")
    train_df = run_features.filter("split = 'train'")
    top_surfaces = (
        train_df.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(max_surfaces)
    )
    train_df = train_df.filter(
        F.col("label").isin([surface.label for surface in top_surfaces])
    )
    n_runs, *non_null_counts = train_df.agg(
        F.count("*"), *map(F.count, FEATURES)
    ).first()
    if not n_runs:
        return None
    all_null_features = [
        name for name, count in zip(FEATURES, non_null_counts) if not count
    ]
    imputed_columns = [f"{name}_filled" for name in FEATURES]
    stages = [
        StringIndexer(inputCol="label", outputCol="label_index"),
        Imputer(inputCols=list(FEATURES), outputCols=imputed_columns),
        VectorAssembler(inputCols=imputed_columns, outputCol="features"),
        NaiveBayes(labelCol="label_index", modelType="gaussian", probabilityCol=""),
    ]
    return Pipeline(stages=stages).fit(train_df.fillna(0.0, all_null_features))


def predict_surfaces(run_features: DataFrame, model: PipelineModel | None) -> DataFrame:
    if model is None:
        return run_features.select(
            "run_id", "split", "label", F.lit(None).cast("string").alias("predicted")
        )
    labels = F.lit(model.stages[0].labels)
    predictions = PipelineModel(model.stages[1:]).transform(run_features)
    return predictions.select(
        "run_id",
        "split",
        "label",
        labels[F.col("prediction").cast("int")].alias("predicted"),
    )


def accuracy_by_surface(predictions: DataFrame) -> DataFrame:
    is_correct = (F.col("predicted") == F.col("label")).cast("double")
    test_by_label = predictions.filter("split = 'test'").groupBy("label")
    return test_by_label.agg(
        F.count("*").alias("n_runs"), F.avg(is_correct).alias("accuracy")
    )
