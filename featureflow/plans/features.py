"""Stored feature table jobs: validation with quarantine, current rows, coverage, staleness, orphans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.operators import features
from featureflow.plans.common import current_listing, feature_width, model_row, new_scratch_folder
from featureflow.sources.tables import read_table


def _active_width(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    model = model_row(spark, data_dir)
    return int(model["model_id"]), feature_width(model)


def stale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-model rows computed from an older version of their file."""
    model_id, _ = _active_width(spark, data_dir)
    rows = features.distinct_rows(read_table(spark, data_dir, "feature_rows").where(F.col("model_id") == model_id))
    latest = features.latest_per_key(rows, ["path"], "computed_at", features.FEATURE_COLUMNS)
    return features.stale_features(latest, current_listing(spark, data_dir, ["path", "modificationTime"]))


def orphan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (path, model) of feature rows whose file is gone: rows and latest write."""
    corpus_paths = read_table(spark, data_dir, "image_files").select("path")
    return features.orphan_features(read_table(spark, data_dir, "feature_rows"), corpus_paths)


def features_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model id in either table: rows, files, usable rows and latest write."""
    _, width = _active_width(spark, data_dir)
    return features.features_by_model(
        read_table(spark, data_dir, "feature_rows"), read_table(spark, data_dir, "feature_models"), width
    )


def current_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (path, model) with a usable row and a file in the corpus: its latest usable row."""
    _, width = _active_width(spark, data_dir)
    return features.current_features(
        read_table(spark, data_dir, "feature_rows"), read_table(spark, data_dir, "feature_models"),
        read_table(spark, data_dir, "image_files").select("path"), width,
    ).select(*features.FEATURE_COLUMNS)


def class_feature_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, class and dimension of the current feature rows: files, mean and spread."""
    return features.class_centroids(current_feature_rows(spark, data_dir))


def current_features(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the current feature table as Parquet and return it as read back."""
    folder = target or new_scratch_folder(spark, "current-features")
    current_feature_rows(spark, data_dir).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


@dataclass
class ValidationResult:
    """Where the clean and quarantine tables were written, and the quarantine rows."""

    clean: str
    quarantine: str
    rejected: DataFrame


def validate_feature_table(spark: SparkSession, data_dir: str, clean: str | None = None,
                           quarantine: str | None = None) -> ValidationResult:
    """Tag every distinct feature row with its first failing check; write the valid rows
    to ``clean`` and the invalid ones, with their reason, to ``quarantine``.

    The tagged rows are written once and both outputs are read back from that write,
    so the checks run a single time.
    """
    _, width = _active_width(spark, data_dir)
    tagged = features.validate_rows(
        read_table(spark, data_dir, "feature_rows"), read_table(spark, data_dir, "feature_models"), width
    )
    staging = new_scratch_folder(spark, "validated")
    tagged.write.parquet(staging)
    written = spark.read.parquet(staging).withColumn("valid", F.col("reason").isNull())
    clean = clean or new_scratch_folder(spark, "features-clean")
    quarantine = quarantine or new_scratch_folder(spark, "features-quarantine")
    written.where(F.col("valid")).select(*features.FEATURE_COLUMNS).write.mode("errorifexists").parquet(clean)
    written.where(~F.col("valid")).select("path", "model_id", "computed_at", "reason").write.mode("errorifexists").parquet(quarantine)
    return ValidationResult(clean, quarantine, spark.read.parquet(quarantine))


def feature_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined feature rows with their reason (the clean table is written too)."""
    return validate_feature_table(spark, data_dir).rejected


# DuckDB SQL stating what ``orphan_features`` returns, over the tables as views.
ORPHAN_FEATURES_SQL = """
SELECT path, model_id, count(*)::BIGINT AS n_rows, max(computed_at) AS last_computed_at
FROM feature_rows f
WHERE NOT EXISTS (SELECT 1 FROM image_files i WHERE i.path = f.path)
GROUP BY path, model_id"""
