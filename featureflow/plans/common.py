"""Shared steps of the jobs: reading the stored tables, the active model, materialising."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featureflow.operators import corpus
from featureflow.session import materialise
from featureflow.sources.tables import read_table

log = logging.getLogger("featureflow")

CORPUS_ROOT = "s3a://example-produce-corpus/fruit-set"
TRAINING_ROOT = f"{CORPUS_ROOT}/Training"
DEFAULT_SEED = 42


def model_row(spark: SparkSession, data_dir: str, model_id: int | None = None) -> Row:
    """The registered model ``model_id``, or the one with status 'active'.

    ``feature_models`` is a small registry; the chosen row holds the weights every
    worker needs, so it is read to the driver once and shipped with the job.
    """
    models = read_table(spark, data_dir, "feature_models")
    chosen = models.where(F.col("status") == "active") if model_id is None else models.where(F.col("model_id") == model_id)
    rows = chosen.limit(2).collect()
    if len(rows) != 1:
        what = "status 'active'" if model_id is None else f"model_id {model_id}"
        raise ValueError(f"expected exactly one feature model with {what}, found {len(rows)}")
    return rows[0]


def feature_width(model: Row) -> int:
    """Number of values a model's flattened output holds: the product of its output shape."""
    width = 1
    for extent in model["output_shape"]:
        width *= int(extent)
    return width


def current_listing(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The current version of every stored file (see ``sources.tables.current_files``)."""
    from featureflow.sources.tables import current_files

    return current_files(read_table(spark, data_dir, "image_files"), columns)


def class_files(spark: SparkSession, data_dir: str, split: str | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """Current, visible, non-empty files directly in a class folder of the corpus."""
    return corpus.class_folder_files(read_table(spark, data_dir, "image_files"), CORPUS_ROOT, split, columns)


def report_rejected(rejected: DataFrame, what: str) -> int:
    """Log how many rows were left out and why; returns the count."""
    counts = rejected.groupBy("reason").count().collect()
    total = sum(int(r["count"]) for r in counts)
    if total:
        detail = ", ".join(f"{r['reason']}: {r['count']}" for r in sorted(counts, key=lambda r: r["reason"]))
        log.warning("%s: left out %d rows (%s)", what, total, detail)
    return total


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder URI below the shared checkpoint folder, for tables a job writes."""
    from featureflow.session import new_folder

    return new_folder(spark, purpose)
