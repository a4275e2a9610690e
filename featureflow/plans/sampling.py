"""Sampling jobs over the Training split of the corpus: whole-corpus, per-class and two-stage draws."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.operators import sampling
from featureflow.plans.common import DEFAULT_SEED, class_files


def training_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current, visible, non-empty Training files directly in a class folder: path, label."""
    return class_files(spark, data_dir, "Training", ["path", "length"]).select("path", "label")


def sample_exact(spark: SparkSession, data_dir: str, n: int = 300, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly n Training files, uniformly without replacement."""
    return sampling.sample_rows(training_candidates(spark, data_dir), n, seed).select("path", "label")


def sample_labels(spark: SparkSession, data_dir: str, m: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly m Training classes, each equally likely whatever its size."""
    return sampling.sample_labels(training_candidates(spark, data_dir), m, seed)


def sample_per_label(spark: SparkSession, data_dir: str, n: int = 3, seed: int = DEFAULT_SEED,
                     labels: Iterable[str] | None = None) -> DataFrame:
    """Exactly n files from every Training class in scope; fails if a class is smaller."""
    files = training_candidates(spark, data_dir)
    if labels is not None:
        files = files.where(F.col("label").isin(sorted(set(labels))))
    return sampling.sample_per_label(files, n, seed).select("path", "label")


def sample_per_label_short(spark: SparkSession, data_dir: str, n: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to n files from every Training class; smaller classes come whole."""
    return sampling.sample_per_label(training_candidates(spark, data_dir), n, seed, allow_short=True).select("path", "label")


def sample_two_stage(spark: SparkSession, data_dir: str, m: int = 4, n: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """m Training classes, then n files from each, as the sampler draws before publishing."""
    return sampling.sample_two_stage(training_candidates(spark, data_dir), m, n, seed).select("path", "label")
