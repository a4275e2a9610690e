"""Reading the stored tables and resolving repeated listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.session import new_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col``.

    Expressed as ``row_number() = 1`` so Spark plans a partial group limit before the
    shuffle: every map task forwards at most one row per key, which keeps a hot key
    from piling up in one reducer.
    """
    cols = columns or df.columns
    needed = list(dict.fromkeys([*keys, order_col, *cols]))
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return (
        df.select(*needed)
        .withColumn("_latest_rank", F.row_number().over(w))
        .where(F.col("_latest_rank") == 1)
        .select(*cols)
    )


def current_files(listing: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current version of every file of a corpus listing.

    A listing has the binary-file schema (path, modificationTime, length, content) and
    may hold a path several times: exact repeats, and older versions with earlier
    modification times. The current version is the row with the latest time. Pass
    ``columns`` to keep only what the caller needs, so ``content`` never leaves the
    scan unless asked for.

    When the output of a function of ``content`` is small, add it to the listing and ask for
    it instead: then no file bytes are shuffled. To keep the bytes themselves, use
    ``current_contents``.
    """
    return latest_per_key(listing, ["path"], "modificationTime", columns)


def current_contents(listing: DataFrame, columns: list[str]) -> DataFrame:
    """``current_files`` for callers that need the file bytes, which mostly stay where they are read.

    A first pass over the paths alone finds those listed more than once and stores them, so
    that Spark knows their size when it joins. Only their rows are ranked; all others pass
    straight through.
    """
    spark = listing.sparkSession
    folder = new_folder(spark, "repeated-paths")
    listing.groupBy("path").count().where("count > 1").select(F.col("path").alias("repeated_path")).write.parquet(folder)
    repeated = spark.read.parquet(folder)
    same_path = F.col("path").eqNullSafe(F.col("repeated_path"))
    single = listing.join(repeated, same_path, "left_anti").select(*columns)
    ranked = current_files(listing.join(repeated, same_path, "left_semi"), columns)
    return single.unionAll(ranked)


def with_current_bytes(chosen: DataFrame, listing: DataFrame) -> DataFrame:
    """Attach the current ``content`` of each chosen path from a corpus listing.

    The listing is first cut to the chosen paths with a semi-join, so only their rows,
    not the whole corpus's bytes, reach the per-path version ranking.
    """
    rows = listing.join(chosen.select("path"), "path", "left_semi")
    return chosen.join(current_files(rows, ["path", "content"]), "path")
