"""Exact, reproducible sampling without replacement.

Every draw ranks candidates by a keyed hash, ``md5("<seed>:<stage>:<key>")``, and keeps
the smallest ranks. A good hash orders the candidates as a uniformly random permutation,
so the first n of that order are a uniform n-subset, and the order depends only on the
seed and the key, never on partitioning or row order. Ties between equal hashes (which
md5 makes practically impossible) fall back to the key itself.

How each draw runs on Spark:

* whole-table draws are a top-k (``orderBy(...).limit(n)``), which Spark plans as a
  per-task top-n followed by one merge of n rows per task;
* per-class draws are ``row_number() <= n`` over a per-label window; Spark applies the
  limit inside each map task before the shuffle (window group limit), so even a class
  that holds a third of the corpus sends only n rows per task across the network.

Counts are exact. Asking for more than exist raises an error, unless the caller asks
for short groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureflow.session import materialise


class SampleSizeError(ValueError):
    """Fewer candidates than the requested sample size."""


def draw_order(seed: int, stage: str, key: Column | str) -> Column:
    """The keyed hash a draw sorts by: md5 of '<seed>:<stage>:<key>' as hex text."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(stage), k))


def sample_rows(df: DataFrame, n: int, seed: int, key: str = "path", stage: str = "row") -> DataFrame:
    """Exactly ``n`` rows drawn uniformly without replacement; fails if fewer exist.

    The result is checked once (it has at most n rows) and returned as a checkpointed
    table, so every later use sees the same rows without redrawing.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    drawn = df.orderBy(draw_order(seed, stage, key), F.col(key)).limit(n)
    drawn = materialise(drawn)
    got = drawn.count()
    if got < n:
        raise SampleSizeError(f"asked for {n} rows, only {got} candidates exist")
    return drawn


def sample_labels(labelled: DataFrame, m: int, seed: int, label: str = "label") -> DataFrame:
    """Exactly ``m`` distinct labels, each equally likely whatever its number of rows."""
    classes = labelled.select(label).distinct()
    return sample_rows(classes, m, seed, key=label, stage="label")


def _rank_within(df: DataFrame, n: int, seed: int, key: str, label: str) -> DataFrame:
    w = Window.partitionBy(label).orderBy(draw_order(seed, "row", key), F.col(key))
    return df.withColumn("_draw_rank", F.row_number().over(w)).where(F.col("_draw_rank") <= n).drop("_draw_rank")


def sample_per_label(df: DataFrame, n: int, seed: int, key: str = "path", label: str = "label",
                     allow_short: bool = False) -> DataFrame:
    """``n`` rows of every label, uniformly without replacement within each label.

    With ``allow_short`` a label with fewer rows contributes all of them; otherwise any
    such label makes the query fail when it runs (no partial result is returned).
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    drawn = _rank_within(df, n, seed, key, label)
    if allow_short:
        return drawn
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_label_rows"))
    checked = drawn.join(sizes, label).withColumn(
        "_ok",
        F.when(
            F.col("_label_rows") < n,
            F.raise_error(F.concat(F.lit(f"a class has fewer than {n} files: "), F.col(label).cast("string"))),
        ).otherwise(F.lit(True)),
    )
    return checked.where(F.col("_ok")).drop("_ok", "_label_rows")


def sample_per_label_strict(df: DataFrame, n: int, seed: int, key: str = "path", label: str = "label") -> DataFrame:
    """Like ``sample_per_label`` without short groups, but checked eagerly and materialised.

    Every label's size is counted with one partial aggregate; a label with fewer than
    ``n`` rows raises before anything is returned.
    """
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_label_rows"))
    short = sizes.where(F.col("_label_rows") < n).limit(5).collect()
    if short:
        names = ", ".join(repr(r[label]) for r in short)
        raise SampleSizeError(f"classes with fewer than {n} files: {names}")
    return materialise(_rank_within(df, n, seed, key, label))


def sample_two_stage(df: DataFrame, m: int, n: int, seed: int, key: str = "path", label: str = "label") -> DataFrame:
    """``m`` labels drawn uniformly, then ``n`` rows from each drawn label.

    The drawn labels are at most ``m`` rows, so they reach the file scan as an ``IN``
    filter rather than a join.
    """
    labels = [r[label] for r in sample_labels(df, m, seed, label).collect()]
    chosen = df.where(F.col(label).isin(labels))
    return sample_per_label_strict(chosen, n, seed, key, label)
