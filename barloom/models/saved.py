"""Persistence for fitted models and their evaluation metrics. Each fit writes a new version under its location."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from barloom.sources.editions import VersionedOutput
from barloom.sources.files import Folder

METRICS_FILE = "metrics.json"
BASELINE_FILE = "baseline"

log = logging.getLogger(__name__)


def save_model(spark: SparkSession, location: str, model: MLWritable | None) -> None:
    """Save the model as a new version. If it is None, write a marker file so the job falls back to its baseline."""
    with VersionedOutput(spark, location).new() as version_path:
        if model is None:
            log.warning(
                "there are no examples to train on, so %s holds the baseline",
                version_path,
            )
            Folder(spark, version_path).write_text(BASELINE_FILE, "")
        else:
            model.save(f"{version_path}/model")


def model_path(spark: SparkSession, location: str) -> str | None:
    """Return the path of the latest model, or None if the latest version is the baseline."""
    version_path = VersionedOutput(spark, location).current()
    return (
        None
        if Folder(spark, f"{version_path}/{BASELINE_FILE}").exists()
        else f"{version_path}/model"
    )


def report_metrics(
    spark: SparkSession, location: str, metrics: Mapping[str, float | None]
) -> None:
    version_path = VersionedOutput(spark, location).current()
    metrics = {**metrics, "is_baseline": model_path(spark, location) is None}
    log.info("test metrics of the model in %s: %s", version_path, dict(metrics))
    Folder(spark, version_path).write_text(
        METRICS_FILE, json.dumps(dict(metrics), indent=2)
    )


def read_metrics(spark: SparkSession, location: str) -> dict[str, float | None]:
    return json.loads(
        Folder(spark, VersionedOutput(spark, location).current()).read_text(
            METRICS_FILE
        )
    )
