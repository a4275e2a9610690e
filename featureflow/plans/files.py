"""File jobs: scanning corpus folders, writing result tables, exporting labelled files,
and publishing them to a bucket without overwriting what is there.

A corpus location is any Hadoop URI (``s3a://bucket/fruit-set``, ``file:/data/fruit-set``).
A corpus *listing* is a DataFrame with the binary-file schema, either scanned from such a
location or stored as a table of an earlier scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions import paths
from featureflow.operators import corpus, sampling, store
from featureflow.plans.common import CORPUS_ROOT, DEFAULT_SEED, TRAINING_ROOT, new_scratch_folder
from featureflow.sources import files as filesrc
from featureflow.sources.tables import current_files, read_table, with_current_bytes


class KeyConflictError(ValueError):
    """Keys that would clash in the bucket once case and Unicode form are folded."""


def scan_class_folders(spark: SparkSession, folder_glob: str) -> DataFrame:
    """Every visible, non-empty file directly inside each folder matched by ``folder_glob``."""
    return filesrc.scan_large_tree(spark, folder_glob)


def scan_jpg_tree(spark: SparkSession, root: str, name_glob: str = "*.jpg") -> DataFrame:
    """Every visible, non-empty file at any depth below ``root`` whose name matches ``name_glob``."""
    return filesrc.scan_large_tree(spark, root, recursive=True, name_glob=name_glob)


def current_table(listing: DataFrame, columns: list[str]) -> DataFrame:
    """Current version of each listed file, projected to ``columns`` (label is derived)."""
    base = current_files(listing, [c for c in columns if c != "label"] or ["path"])
    if "label" in columns:
        base = base.withColumn("label", paths.label_from_path("path"))
    return base.select(*columns)


def write_parquet(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write (path, label, length) of the current files to a new folder and read it back."""
    target = target or new_scratch_folder(spark, "results")
    table = current_table(read_table(spark, data_dir, "image_files"), ["path", "label", "length"])
    filesrc.write_parquet(table, target)
    return spark.read.parquet(target)


def write_parquet_overwrite(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write all current files, then replace them with the '.png' ones; read back the folder."""
    target = target or new_scratch_folder(spark, "results")
    table = current_table(read_table(spark, data_dir, "image_files"), ["path", "length"])
    filesrc.write_parquet_overwrite(table, target)
    filesrc.write_parquet_overwrite(table.where(F.col("path").endswith(".png")), target)
    return spark.read.parquet(target)


def export_files(files: DataFrame, dest: str) -> DataFrame:
    """Copy files (path, label, name, content) to ``dest/<label>/<name>``: path, rel, length."""
    chosen = files.withColumn("rel", F.concat_ws("/", "label", "name"))
    written = filesrc.write_file_tree(chosen, dest, "rel", "content", overwrite=True)
    return chosen.select("path", "rel").join(written.select("rel", F.col("written_length").alias("length")), "rel") \
        .select("path", "rel", "length")


def default_labels(spark: SparkSession, data_dir: str, m: int = 4, seed: int = DEFAULT_SEED) -> list[str]:
    """A reproducible choice of m Training classes (see ``sampling.sample_labels``)."""
    files = corpus.class_folder_files(read_table(spark, data_dir, "image_files"), CORPUS_ROOT, "Training")
    return [r["label"] for r in sampling.sample_labels(files, m, seed).collect()]


def export_labelled_files(spark: SparkSession, data_dir: str, labels: Iterable[str] | None = None,
                          dest: str | None = None) -> DataFrame:
    """Copy the Training files of the chosen classes into ``dest`` as <label>/<name>."""
    labels = sorted(set(labels)) if labels is not None else default_labels(spark, data_dir)
    dest = dest or new_scratch_folder(spark, "export")
    listing = read_table(spark, data_dir, "image_files")
    chosen = corpus.class_folder_files(listing, CORPUS_ROOT, "Training").where(F.col("label").isin(labels))
    return export_files(with_current_bytes(chosen, listing), dest)


def bucket_keys(spark: SparkSession, bucket: str) -> DataFrame:
    """Keys of the objects below ``bucket`` (relative paths); a missing bucket is empty."""
    root = bucket.rstrip("/") + "/"
    try:
        listed = filesrc.list_tree(spark, bucket).select("path")
        listed.limit(1).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], "key string")
        raise
    qualified = filesrc.qualified(root)
    return listed.select(F.substring(F.col("path"), len(qualified) + 1, 1 << 30).alias("key"))


def bytes_to_send(chosen: DataFrame, listing: DataFrame) -> DataFrame:
    """Attach the bytes of chosen files (path, key).

    The choice is stored first, so that Spark knows how small it is and sends it to where the
    listing is read: the bytes of other files then stay there.
    """
    folder = new_scratch_folder(chosen.sparkSession, "to-send")
    chosen.write.parquet(folder)
    return with_current_bytes(chosen.sparkSession.read.parquet(folder), listing)


def upload_missing(sources: DataFrame, listed_keys: DataFrame, bucket: str, listing: DataFrame | None = None) -> DataFrame:
    """Upload each source whose key is not listed; never overwrite or delete.

    ``sources`` has ``key`` and ``content``, or ``key`` and ``path`` if ``listing`` has the files'
    bytes. Then keys alone decide what is sent, and only those files' bytes are fetched. The
    writer checks every target once more, so an object that appeared meanwhile is kept. Returns
    the sources with ``action`` = 'uploaded' or 'skipped'.
    """
    planned = store.sync_plan(sources, listed_keys.select("key"))
    to_send = planned.where(F.col("action") == "uploaded")
    if listing is not None:
        to_send = bytes_to_send(to_send.select("path", "key"), listing)
    written = filesrc.write_file_tree(to_send, bucket, "key", "content", overwrite=False)
    done = written.where(F.col("action") == "written").select(F.col("rel").alias("key"), F.lit(True).alias("_sent"))
    return planned.drop("content").join(done, "key", "left").withColumn(
        "action", F.when(F.col("_sent"), F.lit("uploaded")).otherwise(F.lit("skipped"))
    ).drop("_sent")


def listed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the stored bucket listing; without a listing the bucket counts as empty."""
    try:
        return read_table(spark, data_dir, "store_objects").select("key")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "key string")


def sync_missing_files(spark: SparkSession, data_dir: str, bucket: str | None = None) -> DataFrame:
    """Upload every Training file whose bucket key is not in the bucket yet: path, key, action.

    Existing objects are those of the stored bucket listing plus whatever the target
    bucket folder already holds, so a second run uploads nothing.
    """
    bucket = bucket or new_scratch_folder(spark, "bucket")
    existing = listed_keys(spark, data_dir).union(bucket_keys(spark, bucket)).distinct()
    listing_table = read_table(spark, data_dir, "image_files")
    sources = corpus.files_below(listing_table, TRAINING_ROOT, ["path", "length"]) \
        .withColumn("key", paths.object_key("path", TRAINING_ROOT))
    return upload_missing(sources, existing, bucket, listing_table).select("path", "key", "action")


def check_key_conflicts(sources: DataFrame, listing: DataFrame) -> None:
    """Fail when source keys clash with each other or with bucket keys.

    Call it before publishing to a store, or for readers, that fold case or Unicode form.
    Publication itself compares keys exactly.
    """
    clashes = store.key_conflicts(sources.select("key"), listing).limit(5).collect()
    if clashes:
        raise KeyConflictError(f"keys clash once case and Unicode form are folded: {[r['key'] for r in clashes]}")


def publish_sample(spark: SparkSession, drawn: DataFrame, listing: DataFrame, staging: str, bucket: str) -> DataFrame:
    """Stage drawn files (path, label, name, content) as <label>/<name>, then upload the
    staged copies whose key ('Images/<label with _>/<name>') the bucket lacks.

    Only the drawn keys are looked up in the bucket, however many objects it holds.
    """
    staged = export_files(drawn, staging)
    keyed = drawn.select(
        "path", "label", "name",
        F.concat(F.lit("Images/"), paths.normalise_label("label"), F.lit("/"), F.col("name")).alias("key"),
    )
    root = staging.rstrip("/")
    copies = filesrc.scan_files(spark, root, recursive=True).select(
        F.col("path").alias("_staged_path"), "content"
    )
    this_run = staged.select("path", "rel").join(keyed, "path")
    sources = this_run.withColumn("_staged_path", F.concat(F.lit(filesrc.qualified(root) + "/"), F.col("rel"))) \
        .join(copies, "_staged_path").drop("_staged_path")
    return upload_missing(sources, listing, bucket).select("path", "label", "key", "action")


def two_stage_sample_publish_job(spark: SparkSession, data_dir: str, m: int = 4, n: int = 3,
                                 seed: int = DEFAULT_SEED, staging: str | None = None,
                                 bucket: str | None = None) -> DataFrame:
    """Draw m classes and n files of each, stage them, and upload the keys the bucket lacks."""
    listing_table = read_table(spark, data_dir, "image_files")
    files = corpus.class_folder_files(listing_table, CORPUS_ROOT, "Training", ["path", "length"])
    drawn = sampling.sample_two_stage(files.select("path", "label", "name"), m, n, seed)
    with_bytes = with_current_bytes(drawn, listing_table)
    return publish_sample(
        spark, with_bytes, listed_keys(spark, data_dir),
        staging or new_scratch_folder(spark, "staging"), bucket or new_scratch_folder(spark, "bucket"),
    )


def uniform_sample_export_job(spark: SparkSession, data_dir: str, n: int = 300, seed: int = DEFAULT_SEED,
                              staging: str | None = None) -> DataFrame:
    """Draw n '.jpg' files from the whole Training tree and copy them to ``staging`` as <label>/<name>."""
    listing_table = read_table(spark, data_dir, "image_files")
    candidates = corpus.filter_file_names(corpus.files_below(listing_table, TRAINING_ROOT), ".jpg")
    drawn = sampling.sample_rows(candidates.select("path", "label", "name"), n, seed)
    with_bytes = with_current_bytes(drawn, listing_table)
    exported = export_files(with_bytes, staging or new_scratch_folder(spark, "staging"))
    return exported.join(drawn.select("path", "label"), "path").select(
        "path", "label", F.col("rel").alias("dest"), "length"
    )
