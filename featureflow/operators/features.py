"""Operators over stored feature rows: validation, current rows, coverage and staleness.

A feature row is (path, label, features, model_id, source_mtime, computed_at). Rows
equal in (path, model_id, computed_at) are exact repeats and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.functions.vectors import all_finite, usable_vector
from featureflow.sources.tables import latest_per_key

FEATURE_COLUMNS = ["path", "label", "features", "model_id", "source_mtime", "computed_at"]
ROW_KEY = ["path", "model_id", "computed_at"]


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Feature rows with exact repeats removed."""
    return rows.dropDuplicates(ROW_KEY)


def rejection_reason(width: int, known_model: Column) -> Column:
    """The first failing check of a feature row, or null for a valid row."""
    f = F.col("features")
    return (
        F.when(f.isNull(), F.lit("null_features"))
        .when(F.size(f) != width, F.lit("bad_length"))
        .when(~all_finite(f), F.lit("non_finite"))
        .when(~known_model, F.lit("unknown_model"))
        .when(F.col("label").isNull(), F.lit("null_label"))
    )


def validate_rows(rows: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Distinct rows with a ``reason`` column (null when valid)."""
    known = models.select("model_id").distinct().withColumn("_known", F.lit(True))
    return (
        distinct_rows(rows)
        .join(known, "model_id", "left")
        .withColumn("reason", rejection_reason(width, F.coalesce(F.col("_known"), F.lit(False))))
        .drop("_known")
    )


def model_rows(rows: DataFrame, model_id: int, width: int) -> DataFrame:
    """One usable row per path for ``model_id``: valid vector, latest ``computed_at``."""
    kept = rows.where((F.col("model_id") == model_id) & usable_vector(F.col("features"), width))
    return latest_per_key(kept, ["path"], "computed_at", FEATURE_COLUMNS)


def current_features(rows: DataFrame, models: DataFrame, corpus_paths: DataFrame, width: int) -> DataFrame:
    """Per (path, model) the latest usable row: valid vector, label set, registered model,
    and a path that exists in the corpus."""
    usable = (
        rows.where(usable_vector(F.col("features"), width) & F.col("label").isNotNull())
        .join(models.select("model_id").distinct(), "model_id", "left_semi")
        .join(corpus_paths.select("path").distinct(), "path", "left_semi")
    )
    return latest_per_key(usable, ["path", "model_id"], "computed_at", FEATURE_COLUMNS)


def class_centroids(current: DataFrame) -> DataFrame:
    """Per (model, label, dimension) of current feature rows: files, mean and sample deviation.

    Each vector is exploded to (dimension, value) in the same stage that starts the
    aggregate, so only per-group partial sums and counts cross the shuffle; a class that
    holds most of the corpus is folded map-side like any other. Comparing one label's
    rows across models shows classes whose features move between model versions.
    """
    return (
        current.select("model_id", "label", F.posexplode("features").alias("dim", "value"))
        .groupBy("model_id", "label", "dim")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
        )
    )


def features_by_model(rows: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Per model id in either table: rows, paths, valid rows and latest write."""
    valid = usable_vector(F.col("features"), width) & F.col("label").isNotNull()
    per_model = distinct_rows(rows).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("path").alias("n_paths"),
        F.count(F.when(valid, F.lit(1))).alias("valid_rows"),
        F.max("computed_at").alias("last_computed_at"),
    )
    return (
        models.select("model_id", "name", "status")
        .join(per_model, "model_id", "full")
        .select(
            "model_id", "name", "status",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_paths", F.lit(0)).cast("bigint").alias("n_paths"),
            F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
            "last_computed_at",
        )
    )


def orphan_features(rows: DataFrame, corpus_paths: DataFrame) -> DataFrame:
    """Per (path, model) whose path no longer exists: row count and latest write."""
    return (
        rows.join(corpus_paths.select("path").distinct(), "path", "left_anti")
        .groupBy("path", "model_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("computed_at").alias("last_computed_at"))
    )


def stale_features(active: DataFrame, current: DataFrame) -> DataFrame:
    """Rows computed from an older version than the file's current one."""
    files = current.select("path", F.col("modificationTime").alias("current_mtime"))
    return (
        active.join(files, "path")
        .where(F.col("current_mtime") > F.col("source_mtime"))
        .select("path", "computed_at", "source_mtime", "current_mtime")
    )


def attach_by_key(files: DataFrame, features: DataFrame) -> DataFrame:
    """Put feature vectors back on their corpus rows with an inner equi-join on ``path``."""
    return files.join(features.select("path", "features"), "path", "inner")
