"""Model persistence and the training run log, a gold table with one row per trained model."""

import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    format_string,
    isnotnull,
    max_by,
    struct,
)

from tillwise.ml.evaluation import CONFUSION_COUNTS, performance_tier
from tillwise.sources.lakehouse import Lakehouse
from tillwise.sources.literals import create_literal_df

RUN_LOG_TABLE = "model_runs"
_RUN_LOG_SCHEMA = """
    run_id string, model_name string, params map<string,string>, metrics map<string,double>,
    model_path string
"""

# Appends to a table share its staging directory, so writes from concurrent runs are serialized.
_LOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class TrainingRun:
    """Parameters, metrics and model path recorded for a training run."""

    model_name: str
    params: Mapping[str, object]
    metrics: Mapping[str, float | None]
    model_path: str | None = None


def save_model(lake: Lakehouse, model_name: str, model: PipelineModel) -> str:
    """Save a model to a new directory, preserving earlier versions, and return the path."""
    path = (
        f"{lake.root}/models/{model_name.lower().replace(' ', '_')}/{uuid.uuid4().hex}"
    )
    model.write().session(lake.spark).save(path)
    return path


def runs_to_dataframe(spark: SparkSession, runs: Sequence[TrainingRun]) -> DataFrame:
    """Convert runs to a DataFrame, assigning each a new ``run_id``."""
    rows = [
        (
            uuid.uuid4().hex,
            run.model_name,
            [(name, str(value)) for name, value in run.params.items()],
            list(run.metrics.items()),
            run.model_path,
        )
        for run in runs
    ]
    return create_literal_df(spark, rows, _RUN_LOG_SCHEMA)


def log_runs(lake: Lakehouse, runs: Sequence[TrainingRun]) -> None:
    """Append runs to the log."""
    entries = runs_to_dataframe(lake.spark, runs).coalesce(1)
    with _LOG_LOCK:
        lake.gold.append(
            RUN_LOG_TABLE, entries.withColumn("logged_at", current_timestamp())
        )


def get_latest_runs(run_log: DataFrame) -> DataFrame:
    """Return the latest run for each model."""
    run_struct = struct(*(name for name in run_log.columns if name != "model_name"))
    latest_run = max_by(run_struct, struct("logged_at", "run_id")).alias("run")
    return run_log.groupBy("model_name").agg(latest_run).select("model_name", "run.*")


def load_latest_model(lake: Lakehouse, model_name: str) -> PipelineModel:
    """Load the most recently logged model with the given name."""
    saved_runs = lake.gold.read(RUN_LOG_TABLE).filter(isnotnull("model_path"))
    run = get_latest_runs(saved_runs.filter(col("model_name") == model_name)).first()
    if run is None:
        raise LookupError(f"No model named {model_name!r} has been saved yet")
    return PipelineModel.load(run.model_path)


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Summarize each run's train/test sizes, test set confusion matrix and performance tier."""
    metrics = col("metrics")
    count_names = ("train_count", "test_count", *CONFUSION_COUNTS)
    counts = {name: metrics[name].cast("bigint") for name in count_names}
    note = format_string(
        "TP=%d, TN=%d, FP=%d, FN=%d", *map(counts.get, CONFUSION_COUNTS)
    )
    return runs.select(
        "model_name",
        (counts["train_count"] + counts["test_count"]).alias("input_count"),
        *(count.alias(name) for name, count in counts.items()),
        metrics["auc"].alias("auc"),
        performance_tier(metrics["auc"]).alias("performance"),
        note.alias("confusion_matrix_note"),
    )
