"""Operators over a corpus listing: one row per stored file, with the binary-file schema.

The corpus is a tree ``<root>/<split>/<label>/<name>``. A file's class is the folder
that directly holds it. Every operator here is plain Catalyst expressions, so the
listing's ``content`` column is pruned away at the scan unless an operator needs it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureflow.functions import paths
from featureflow.session import materialise
from featureflow.sources.tables import current_contents, current_files, latest_per_key


def with_label_and_name(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``label`` (parent folder) and ``name`` (last segment) columns."""
    return df.withColumn("label", paths.label_from_path(path_col)).withColumn("name", paths.file_name(path_col))


def visible_nonempty(df: DataFrame) -> Column:
    """Files a scan returns: name not starting with '_' or '.', and at least one byte."""
    return ~paths.is_hidden_name(paths.file_name("path")) & (F.col("length") > 0)


def class_folder_files(listing: DataFrame, root: str, split: str | None = None,
                       columns: list[str] | None = None) -> DataFrame:
    """Current, visible, non-empty files directly in a class folder ``<root>/<split>/<label>/<name>``.

    Adds ``split``, ``label`` and ``name``. Files in deeper folders are left out.
    """
    keep = columns or ["path", "modificationTime", "length"]
    base = current_files(listing, list(dict.fromkeys(["path", "length", *keep])))
    out = (
        base.where(F.col("path").startswith(root.rstrip("/") + "/") & (paths.depth_below("path", root) == 3))
        .where(visible_nonempty(base))
        .withColumn("split", paths.split_from_path("path", root))
    )
    if split is not None:
        out = out.where(F.col("split") == split)
    return with_label_and_name(out)


def duplicate_content(listing: DataFrame, root: str) -> DataFrame:
    """Class-folder files whose bytes equal another file's, with how widely each copy spreads.

    One row per such file: path, split, label, digest (SHA-256 of the bytes, hex), copies
    (files with that digest), n_labels and n_splits (distinct labels and splits among them).
    The digest is taken in the scan stage, so the version ranking and every later shuffle
    move 64 hex characters per file instead of its bytes. The small (path, split, label,
    digest) table is checkpointed, then counted per digest with partial aggregation; a
    digest shared by a third of the corpus is still one aggregate row, and adaptive
    execution sizes the join back to the files at run time.
    """
    hashed = listing.select("path", "modificationTime", "length", F.sha2(F.col("content"), 256).alias("digest"))
    files = materialise(
        class_folder_files(hashed, root, None, ["path", "length", "digest"]).select("path", "split", "label", "digest")
    )
    groups = (
        files.groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("label").alias("n_labels"),
            F.count_distinct("split").alias("n_splits"),
        )
        .where(F.col("copies") > 1)
    )
    return files.join(groups, "digest").select("path", "split", "label", "digest", "copies", "n_labels", "n_splits")


def files_below(listing: DataFrame, root: str, columns: list[str] | None = None) -> DataFrame:
    """Current, visible, non-empty files at any depth below ``root``, with label and name."""
    keep = columns or ["path", "modificationTime", "length"]
    base = current_files(listing, list(dict.fromkeys(["path", "length", *keep])))
    out = base.where(F.col("path").startswith(root.rstrip("/") + "/")).where(visible_nonempty(base))
    return with_label_and_name(out)


def distinct_paths(listing: DataFrame) -> DataFrame:
    """Each stored path once."""
    return listing.select("path").distinct()


def distinct_labels(files: DataFrame) -> DataFrame:
    """The classes: distinct labels of a labelled file table."""
    return files.select("label").distinct()


def files_by_label(files: DataFrame) -> DataFrame:
    """Per class, its file names once each in code-point order, and their number.

    The names of one class end up in one row by definition; partial aggregation
    builds per-task sets first so only distinct names cross the shuffle.
    """
    return (
        files.groupBy("label")
        .agg(F.sort_array(F.collect_set("name")).alias("files"))
        .withColumn("n", F.size("files").cast("bigint"))
    )


def class_balance(files: DataFrame) -> DataFrame:
    """Files and bytes per (split, label), and each class's share of its split's files."""
    per_class = files.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("bigint").alias("bytes")
    )
    split_total = F.sum("n_files").over(Window.partitionBy("split"))
    return per_class.withColumn("share", F.col("n_files") / split_total)


def add_row_id(df: DataFrame) -> DataFrame:
    """Add a unique 64-bit ``row_id`` and materialise it, so every reuse sees the same ids.

    ``monotonically_increasing_id`` depends on partitioning, so a re-evaluated plan could
    number rows differently; a reliable checkpoint fixes the ids once.
    """
    return materialise(df.withColumn("row_id", F.monotonically_increasing_id()))


def preview(df: DataFrame, n: int = 20, order_by: str = "path") -> DataFrame:
    """The first ``n`` rows in a fixed order: a top-k, not a full sort."""
    return df.orderBy(order_by).limit(n)


def file_versions(listing: DataFrame) -> DataFrame:
    """One row per path: its current version plus how many versions and rows it had."""
    counts = listing.groupBy("path").agg(
        F.count_distinct("modificationTime").cast("int").alias("versions"),
        F.count(F.lit(1)).cast("int").alias("rows"),
    )
    latest = current_contents(listing, ["path", "modificationTime", "length", "content"])
    return latest.join(counts, "path").select("path", "modificationTime", "length", "content", "versions", "rows")


def restrict_to_labels(files: DataFrame, labels: Iterable[str] | DataFrame) -> DataFrame:
    """Keep files whose label equals one of ``labels`` exactly.

    A Python list becomes an ``IN`` set evaluated in the scan stage; a DataFrame of
    labels is joined as a left-semi join, which AQE broadcasts when it is small.
    """
    if isinstance(labels, DataFrame):
        return files.join(labels.select("label").distinct(), "label", "left_semi")
    wanted = sorted(set(labels))
    return files.where(F.col("label").isin(wanted))


def filter_file_names(df: DataFrame, text: str = ".jpg") -> DataFrame:
    """Keep rows whose file name contains ``text``, case-sensitively."""
    return df.where(paths.file_name("path").contains(text))


__all__ = [
    "with_label_and_name", "class_folder_files", "files_below", "distinct_paths", "distinct_labels",
    "files_by_label", "class_balance", "add_row_id", "preview", "file_versions", "restrict_to_labels",
    "filter_file_names", "latest_per_key", "duplicate_content",
]
