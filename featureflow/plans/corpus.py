"""Corpus listing jobs: labels, names, splits, keys, counts, previews and versions.

All of them run on the listing table (one row per stored object, binary-file schema)
with built-in expressions only; ``content`` is read only by jobs that return it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions import paths
from featureflow.functions.images import decodable
from featureflow.operators import corpus, features, store
from featureflow.plans.common import (
    CORPUS_ROOT, TRAINING_ROOT, class_files, current_listing, feature_width, materialise, model_row,
)
from featureflow.sources.tables import read_table


def _distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files").select("path").distinct()


def label_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored path with its label: the folder that directly holds the file."""
    return _distinct_paths(spark, data_dir).select("path", paths.label_from_path("path").alias("label"))


def label_and_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored path split into its label folder and file name."""
    return _distinct_paths(spark, data_dir).select(
        "path", paths.label_from_path("path").alias("label"), paths.file_name("path").alias("name")
    )


def normalise_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct label with its key-safe spelling (spaces become underscores)."""
    labels = _distinct_paths(spark, data_dir).select(paths.label_from_path("path").alias("label")).distinct()
    return labels.select("label", paths.normalise_label("label").alias("normalised"))


def split_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored path with its split (the first folder below the corpus root)."""
    return _distinct_paths(spark, data_dir).select("path", paths.split_from_path("path", CORPUS_ROOT).alias("split"))


def filter_file_names(spark: SparkSession, data_dir: str, text: str = ".jpg") -> DataFrame:
    """Stored paths whose file name contains ``text`` (case-sensitive), with the name."""
    return corpus.filter_file_names(_distinct_paths(spark, data_dir), text).select(
        "path", paths.file_name("path").alias("name")
    )


def object_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Training path with its key in the publication bucket."""
    prefix = TRAINING_ROOT + "/"
    return (
        _distinct_paths(spark, data_dir)
        .where(F.col("path").startswith(prefix))
        .select("path", paths.object_key("path", TRAINING_ROOT).alias("key"))
    )


def training_sources(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current visible non-empty files at any depth below the Training root, with their key."""
    listing = read_table(spark, data_dir, "image_files")
    files = corpus.files_below(listing, TRAINING_ROOT, columns)
    return files.withColumn("key", paths.object_key("path", TRAINING_ROOT))


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training files whose bucket key is not in the bucket listing."""
    listing = read_table(spark, data_dir, "store_objects")
    return store.missing_keys(training_sources(spark, data_dir), listing).select("path", "key")


def verify_published_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Training file: is its published copy missing, matching or of another size?"""
    listing = read_table(spark, data_dir, "store_objects")
    return store.verify_published(training_sources(spark, data_dir), listing).select("path", "key", "status")


def export_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training files whose key clashes with another key once case and Unicode form are folded."""
    listing = read_table(spark, data_dir, "store_objects")
    return store.key_conflicts(training_sources(spark, data_dir, ["path"]), listing).select("path", "key", "clash_with")


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current visible non-empty file of the corpus with label, name and size; no bytes."""
    listing = read_table(spark, data_dir, "image_files")
    return corpus.files_below(listing, CORPUS_ROOT).select("path", "label", "name", "length", "modificationTime")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classes of the Training split."""
    return corpus.distinct_labels(class_files(spark, data_dir, "Training"))


def files_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Training class: its file names in code-point order and their count."""
    return corpus.files_by_label(class_files(spark, data_dir, "Training"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and share of the split per (split, label)."""
    return corpus.class_balance(class_files(spark, data_dir)).select("split", "label", "n_files", "bytes", "share")


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the corpus in one row."""
    listing = read_table(spark, data_dir, "image_files").withColumn("decodable", decodable(F.col("content")))
    files = corpus.class_folder_files(listing, CORPUS_ROOT, None, ["path", "length", "decodable"])
    return files.agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count(F.when(F.col("split") == "Training", 1)).alias("n_training"),
        F.count(F.when(F.col("split") == "Test", 1)).alias("n_test"),
        F.count_distinct(F.when(F.col("split") == "Training", F.col("label"))).alias("n_classes"),
        F.count(F.when(~F.col("decodable"), 1)).alias("n_undecodable"),
        F.sum("length").cast("bigint").alias("bytes"),
    )


def add_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current file with a unique, materialised 64-bit row id."""
    return corpus.add_row_id(current_listing(spark, data_dir, ["path"])).select("path", "row_id")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 current files with the smallest paths."""
    files = current_listing(spark, data_dir, ["path", "length", "modificationTime"])
    return corpus.preview(files.withColumn("label", paths.label_from_path("path")), 20).select(
        "path", "label", "length", "modificationTime"
    )


def current_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per path, with its number of versions and of rows."""
    return corpus.file_versions(read_table(spark, data_dir, "image_files"))


def restrict_to_labels(spark: SparkSession, data_dir: str, labels: Iterable[str] | None = None) -> DataFrame:
    """Current files of the chosen classes (default: the two largest Training classes)."""
    files = current_listing(spark, data_dir, ["path", "length"]).withColumn("label", paths.label_from_path("path"))
    if labels is None:
        labels = [r["label"] for r in corpus.class_balance(class_files(spark, data_dir, "Training"))
                  .orderBy(F.desc("n_files"), "label").limit(2).collect()]
    return corpus.restrict_to_labels(files, labels).select("path", "label", "length")


def attach_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current files joined with the active model's latest usable feature row, by path."""
    model = model_row(spark, data_dir)
    width = feature_width(model)
    rows = read_table(spark, data_dir, "feature_rows")
    latest = features.model_rows(rows, int(model["model_id"]), width)
    files = current_listing(spark, data_dir, ["path", "length"]).withColumn("label", paths.label_from_path("path"))
    return features.attach_by_key(files, latest).select("path", "label", "length", "features")


def project_result_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feature rows in the result layout, exact repeats once."""
    rows = features.distinct_rows(read_table(spark, data_dir, "feature_rows"))
    return rows.select("path", "label", "features", "model_id", "computed_at")


def duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-folder files of the corpus whose bytes also appear under another path.

    Identical images in Training and Test leak test data into the fit, and one image
    filed under two labels teaches the model two answers; ``n_splits`` and ``n_labels``
    show which of these a group of copies is.
    """
    return corpus.duplicate_content(read_table(spark, data_dir, "image_files"), CORPUS_ROOT)


# DuckDB SQL stating what the listing queries above return, over the tables as views.
# Shared pieces: the current version of each path, and the visible, non-empty files
# directly in a class folder '<root>/<split>/<label>/<name>'.
_CURRENT_SQL = """
    SELECT path, modificationTime, length FROM (
        SELECT path, modificationTime, length,
               row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC) AS rn
        FROM image_files) WHERE rn = 1"""

_CLASS_FILES_SQL = f"""
    SELECT path, modificationTime, length,
           string_split(path, '/')[5] AS split,
           string_split(path, '/')[-2] AS label,
           string_split(path, '/')[-1] AS name
    FROM ({_CURRENT_SQL})
    WHERE starts_with(path, 's3a://example-produce-corpus/fruit-set/')
      AND len(string_split(path, '/')) = 7
      AND NOT (starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.'))
      AND length > 0"""

_TRAINING_SOURCES_SQL = f"""
    SELECT path, length,
           'Images/' || replace(substr(path, length('s3a://example-produce-corpus/fruit-set/Training/') + 1), ' ', '_') AS key
    FROM ({_CURRENT_SQL})
    WHERE starts_with(path, 's3a://example-produce-corpus/fruit-set/Training/')
      AND NOT (starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.'))
      AND length > 0"""

LABEL_FROM_PATH_SQL = """
SELECT DISTINCT path, string_split(path, '/')[-2] AS label FROM image_files"""

LABEL_AND_NAME_SQL = """
SELECT DISTINCT path, string_split(path, '/')[-2] AS label, string_split(path, '/')[-1] AS name FROM image_files"""

NORMALISE_LABEL_SQL = """
SELECT label, replace(label, ' ', '_') AS normalised
FROM (SELECT DISTINCT string_split(path, '/')[-2] AS label FROM image_files)"""

SPLIT_FROM_PATH_SQL = """
SELECT DISTINCT path,
       string_split(substr(path, length('s3a://example-produce-corpus/fruit-set/') + 1), '/')[1] AS split
FROM image_files WHERE starts_with(path, 's3a://example-produce-corpus/fruit-set/')"""

FILTER_FILE_NAMES_SQL = """
SELECT DISTINCT path, string_split(path, '/')[-1] AS name
FROM image_files WHERE contains(string_split(path, '/')[-1], '.jpg')"""

DISTINCT_LABELS_SQL = f"""
SELECT DISTINCT label FROM ({_CLASS_FILES_SQL}) WHERE split = 'Training'"""

FILES_BY_LABEL_SQL = f"""
SELECT label, list_sort(list(DISTINCT name)) AS files, count(DISTINCT name)::BIGINT AS n
FROM ({_CLASS_FILES_SQL}) WHERE split = 'Training' GROUP BY label"""

CLASS_BALANCE_SQL = f"""
SELECT split, label, n_files, bytes, n_files / sum(n_files) OVER (PARTITION BY split) AS share
FROM (SELECT split, label, count(*)::BIGINT AS n_files, sum(length)::BIGINT AS bytes
      FROM ({_CLASS_FILES_SQL}) GROUP BY split, label)"""

PREVIEW_SQL = f"""
SELECT path, string_split(path, '/')[-2] AS label, length, modificationTime
FROM ({_CURRENT_SQL}) ORDER BY path LIMIT 20"""

LIST_FILES_SQL = f"""
SELECT path, string_split(path, '/')[-2] AS label, string_split(path, '/')[-1] AS name, length, modificationTime
FROM ({_CURRENT_SQL})
WHERE starts_with(path, 's3a://example-produce-corpus/fruit-set/')
  AND NOT (starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.'))
  AND length > 0"""

OBJECT_KEY_SQL = """
SELECT DISTINCT path,
       'Images/' || replace(substr(path, length('s3a://example-produce-corpus/fruit-set/Training/') + 1), ' ', '_') AS key
FROM image_files WHERE starts_with(path, 's3a://example-produce-corpus/fruit-set/Training/')"""

MISSING_KEYS_SQL = f"""
SELECT path, key FROM ({_TRAINING_SOURCES_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM store_objects o WHERE o.key = s.key)"""

VERIFY_PUBLISHED_FILES_SQL = f"""
SELECT s.path, s.key,
       CASE WHEN o.key IS NULL THEN 'missing' WHEN o.size = s.length THEN 'match' ELSE 'size_mismatch' END AS status
FROM ({_TRAINING_SOURCES_SQL}) s LEFT JOIN store_objects o ON o.key = s.key"""

RESTRICT_TO_LABELS_SQL = f"""
WITH top AS (
    SELECT label FROM ({_CLASS_FILES_SQL}) WHERE split = 'Training'
    GROUP BY label ORDER BY count(*) DESC, label LIMIT 2)
SELECT path, string_split(path, '/')[-2] AS label, length
FROM ({_CURRENT_SQL}) WHERE string_split(path, '/')[-2] IN (SELECT label FROM top)"""

PROJECT_RESULT_COLUMNS_SQL = """
SELECT DISTINCT ON (path, model_id, computed_at) path, label, features, model_id, computed_at FROM feature_rows"""

CURRENT_FILE_VERSIONS_SQL = """
SELECT path, modificationTime, length, content, versions, rows FROM (
    SELECT path, modificationTime, length, content,
           count(DISTINCT modificationTime) OVER (PARTITION BY path)::INT AS versions,
           count(*) OVER (PARTITION BY path)::INT AS rows,
           row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC) AS rn
    FROM image_files) WHERE rn = 1"""

DUPLICATE_CONTENT_SQL = """
WITH current AS (
    SELECT path, length, content FROM (
        SELECT path, length, content,
               row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC) AS rn
        FROM image_files) WHERE rn = 1),
files AS (
    SELECT path, string_split(path, '/')[5] AS split, string_split(path, '/')[-2] AS label,
           sha256(content) AS digest
    FROM current
    WHERE starts_with(path, 's3a://example-produce-corpus/fruit-set/')
      AND len(string_split(path, '/')) = 7
      AND NOT (starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.'))
      AND length > 0),
groups AS (
    SELECT digest, count(*) AS copies, count(DISTINCT label) AS n_labels, count(DISTINCT split) AS n_splits
    FROM files GROUP BY digest HAVING count(*) > 1)
SELECT path, split, label, digest, copies, n_labels, n_splits FROM files JOIN groups USING (digest)"""
