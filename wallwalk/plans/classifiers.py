"""Jobs that train models to classify readings and runs."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from wallwalk.models import door_model, hidden_states, surface_model
from wallwalk.session import new_scratch_path, materialize, run_concurrently
from wallwalk.sources.tables import read_records, read_table
from wallwalk.sources.versions import new_version, publish, stored


def door_classifier(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a classifier on the hand-labelled doors to predict when a robot is beside one, and score every IR reading.

    Writes ``model`` and ``test_auc``, which compares the model's ROC AUC with the fixed-score baseline.
    """
    readings = read_records(spark, data_dir, "readings")
    marks = read_table(spark, data_dir, "door_marks")
    labelled_signals, fixed_score_counts = run_concurrently(
        spark,
        lambda: materialize(door_model.build_labelled_signals(readings, marks)),
        lambda: materialize(door_model.count_fixed_scores(readings, marks)),
    )
    example_counts = materialize(door_model.count_examples(labelled_signals))
    with new_version(
        spark, out or new_scratch_path(spark, "door-classifier")
    ) as version:
        if model := door_model.train_door_model(example_counts):
            model.save(f"{version.folder}/model")
            model = LogisticRegressionModel.load(f"{version.folder}/model")
        scored_levels = materialize(door_model.score_levels(example_counts, model))
        auc_report = door_model.compute_test_auc(
            door_model.with_door_probability(example_counts, scored_levels),
            fixed_score_counts,
        )
        auc_report.write.csv(f"{version.folder}/test_auc", header=True)
    return door_model.with_door_probability(labelled_signals, scored_levels).select(
        "run_id", "seq", "split", "label", "p_door"
    )


def surface_classifier(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_surfaces: int = surface_model.MAX_SURFACES,
) -> DataFrame:
    """Predict each run's floor surface from its motion. Writes ``model``, ``predictions`` and ``test_accuracy``.

    Every run is assigned one of the ``max_surfaces`` most frequent surfaces in the training set.
    """
    telemetry = read_records(spark, data_dir, "telemetry")
    runs = read_table(spark, data_dir, "runs")
    run_features = materialize(surface_model.extract_run_features(telemetry, runs))
    with new_version(
        spark, out or new_scratch_path(spark, "surface-classifier")
    ) as version:
        if model := surface_model.train_surface_model(run_features, max_surfaces):
            model.save(f"{version.folder}/model")
            model = PipelineModel.load(f"{version.folder}/model")
        predictions = stored(
            surface_model.predict_surfaces(run_features, model),
            f"{version.folder}/predictions",
        )
        surface_model.accuracy_by_surface(predictions).write.csv(
            f"{version.folder}/test_accuracy", header=True
        )
    return predictions


def learn_hidden_corridor_states(
    spark: SparkSession, data_dir: str, out: str | None = None, max_iterations: int = 50
) -> DataFrame:
    """Label each IR reading and collision as wall, doorway or obstacle, using an unsupervised hidden Markov model.

    Writes ``model``, which also records the iteration count and whether the fit converged.
    """
    observations = hidden_states.observe(read_records(spark, data_dir, "readings"))
    fit = hidden_states.fit_hmm(observations, max_iterations)
    publish(
        hidden_states.hmm_fit_to_dataframe(spark, fit),
        out or new_scratch_path(spark, "hidden-states"),
        "model",
    )
    return hidden_states.label_states(observations, fit.chain)
