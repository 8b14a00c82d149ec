"""Incremental model training and scoring on streaming telemetry."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.models.cpts import (
    JOINT_COUNTS_SCHEMA,
    fit_cpts,
    compute_joint_counts,
    sum_counts,
)
from wallwalk.models.inference import (
    BELIEF_COLUMNS,
    EVIDENCE_VARIABLES,
    build_belief_table,
    join_scored_cases,
)
from wallwalk.operators.cleaning import is_clean
from wallwalk.operators.features import discretize_features
from wallwalk.session import materialize
from wallwalk.sources.model_files import load_model, write_model
from wallwalk.sources.versions import (
    get_current_version,
    new_version,
    read_versions,
    stored,
)
from wallwalk.streaming.feed import Feed
from wallwalk.streaming.ordered import Columns, Tracker, lag_values, apply_tracker
from wallwalk.streaming.sinks import LiveJob, build_append_job, build_commit_job

_PASSTHROUGH_COLUMNS = (
    "seq",
    "t_us",
    "distance",
    "ir",
    "has_bumps",
    "bumps",
    "has_doors",
    "doors",
)


@dataclass
class _PreviousCountersTracker(Tracker):
    """Emits each row with the previous non-null value of each counter."""

    MEMORY = "bumps bigint, doors bigint"
    OUTPUT = (
        "seq bigint, t_us bigint, distance double, ir double, has_bumps boolean, bumps bigint, "
        "has_doors boolean, doors bigint, previous_bumps bigint, previous_doors bigint"
    )

    bumps: int | None = None
    doors: int | None = None

    def advance(self, records: np.ndarray, config: None) -> Columns:
        return (
            *(records[name] for name in _PASSTHROUGH_COLUMNS),
            self._before(records, "bumps"),
            self._before(records, "doors"),
        )

    def _before(self, records: np.ndarray, counter: str) -> np.ndarray:
        has_value = records[f"has_{counter}"]
        values = records[counter][has_value]
        previous_values = np.zeros(len(records), np.int64)
        if len(values):
            previous_values[has_value] = lag_values(values, getattr(self, counter))
            setattr(self, counter, values[-1])
        return previous_values


def stream_evidence(feed: Feed, clean: bool) -> DataFrame:
    """Return the discretized features of a telemetry feed, using only clean rows if ``clean`` is set."""
    fields = {"distance": F.col("distance"), "ir": F.col("ir")}
    nullable_counters = {}
    for counter in ("bumps", "doors"):
        fields |= {
            f"has_{counter}": F.isnotnull(counter),
            counter: F.zeroifnull(counter),
        }
        nullable_counters[counter] = F.when(F.col(f"has_{counter}"), F.col(counter))
    return discretize_features(
        apply_tracker(
            feed, is_clean() if clean else F.lit(True), fields, _PreviousCountersTracker
        ).withColumns(nullable_counters)
    )


def live_learner(feed: Feed, out: str) -> LiveJob:
    """Publish a new model version under ``model`` after each micro-batch."""
    root = f"{out}/model"

    def update_model(features_df: DataFrame, batch_id: int) -> None:
        current_version = get_current_version(feed.spark, root)
        if current_version and current_version.label == str(batch_id):
            return
        previous_counts_df = read_versions(
            feed.spark,
            [current_version] if current_version else [],
            "counts",
            JOINT_COUNTS_SCHEMA,
        )
        with new_version(feed.spark, root, str(batch_id)) as version:
            counts_df = stored(
                sum_counts(
                    compute_joint_counts(features_df).unionByName(previous_counts_df)
                ),
                f"{version.folder}/counts",
            )
            write_model(fit_cpts(counts_df), version.folder)

    return build_commit_job(
        feed,
        stream_evidence(feed, clean=True),
        out,
        update_model,
        lambda: load_model(feed.spark, root),
    )


def live_beliefs(feed: Feed, out: str, model: DataFrame) -> LiveJob:
    """Append every row with its door belief to ``beliefs``. The model is fixed when the job is built."""
    beliefs_df = join_scored_cases(
        stream_evidence(feed, clean=False),
        materialize(build_belief_table(model)),
        EVIDENCE_VARIABLES,
    )
    return build_append_job(feed, beliefs_df.select(*BELIEF_COLUMNS), out, "beliefs")
