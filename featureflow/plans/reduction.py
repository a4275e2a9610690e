"""Reduction jobs over stored feature vectors: scaler, PCA, scores and diagnostics.

Every job here validates the vectors once, materialises the valid rows, fits on them and
scores them, following ``operators.reduce``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions import paths
from featureflow.operators import features, reduce
from featureflow.plans.common import (
    CORPUS_ROOT, feature_width, materialise, model_row, report_rejected,
)
from featureflow.sources.tables import latest_per_key, read_table

K = 6


@dataclass
class Reduction:
    """The scored rows, the fitted model and the rows left out before fitting."""

    scores: DataFrame
    model: reduce.ReductionModel
    rejected: DataFrame


def model_feature_rows(spark: SparkSession, data_dir: str, model_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(usable, rejected) feature rows of one model (default: the active one), materialised.

    Usable rows hold a valid vector; per path only the row with the latest ``computed_at``
    is kept. Rejected rows carry a reason, exact repeats once. One pass reads, checks and
    ranks all rows.
    """
    model = model_row(spark, data_dir, model_id)
    rows = read_table(spark, data_dir, "feature_rows").where(F.col("model_id") == model["model_id"])
    tagged = reduce.tag_vectors(rows, "features", feature_width(model))
    tagged = tagged.withColumn("_rejected_at", F.when(F.col("reason").isNotNull(), F.col("computed_at")))
    kept = latest_per_key(tagged, ["path", "reason", "_rejected_at"], "computed_at", [*features.FEATURE_COLUMNS, "reason"])
    return reduce.split_tagged(materialise(kept))


def usable_feature_rows(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """The usable rows of ``model_feature_rows``; the others are reported in the log."""
    usable, rejected = model_feature_rows(spark, data_dir, model_id)
    report_rejected(rejected, "feature rows")
    return usable


def fit_feature_rows(spark: SparkSession, data_dir: str, model_id: int | None = None, k: int = K) -> Reduction:
    """Validate, materialise, fit and score the stored rows of one model."""
    usable, rejected = model_feature_rows(spark, data_dir, model_id)
    report_rejected(rejected, "feature rows")
    scores, model = reduce.reduce(usable, "features", k)
    return Reduction(scores, model, rejected)


def _pc_columns(k: int = K) -> list[str]:
    return [f"pc{i + 1}" for i in range(k)]


def reduce_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler + six-axis PCA on the active model's stored features: path, label, pc1..pc6."""
    fitted = fit_feature_rows(spark, data_dir)
    return fitted.scores.select("path", "label", *_pc_columns())


def reduce_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler + six-axis PCA on the shared embedding table: vec_id, label, pc1..pc6."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    good, bad = reduce.split_tagged(materialise(reduce.tag_vectors(table, "embedding", 64)))
    report_rejected(bad, "embeddings")
    scores, _ = reduce.reduce(good, "embedding", K)
    return scores.select("vec_id", "label", *_pc_columns())


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension of the active model's features: the sample standard deviation."""
    scaler = reduce.fit_scaler(usable_feature_rows(spark, data_dir), "features")
    return reduce.stddev_frame(spark, scaler.std.toArray())


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable feature row divided by the fitted deviations: path, scaled."""
    usable = usable_feature_rows(spark, data_dir)
    return reduce.scale(usable, reduce.fit_scaler(usable, "features"), "features").select("path", "scaled")


def to_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable feature rows as dense ML vectors; fails on an empty input."""
    usable = usable_feature_rows(spark, data_dir)
    if usable.isEmpty():
        raise reduce.ReductionError("no usable feature rows to convert")
    return reduce.to_vector(usable, "features").select("path", "vector")


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six fitted axes as (component, dim, loading) rows."""
    return reduce.loadings_frame(spark, fit_feature_rows(spark, data_dir).model)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable path: its six scores."""
    return fit_feature_rows(spark, data_dir).scores.select("path", *_pc_columns())


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component: captured variance and share of the total variance."""
    return reduce.variance_frame(spark, fit_feature_rows(spark, data_dir).model)


def pca_fit_train_project_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the Training split only; score the rows of every split with that fit."""
    usable = usable_feature_rows(spark, data_dir).withColumn("split", paths.split_from_path("path", CORPUS_ROOT))
    model = reduce.fit(usable.where(F.col("split") == "Training"), "features", K)
    return reduce.project(usable, model, "features").select("path", "split", *_pc_columns())


def reduce_wide(rows: DataFrame, column: str = "features", k: int = K) -> DataFrame:
    """Reduce very wide vectors (such as 100,352 network outputs) to k scores per row.

    The rows are stored once, so that the passes of the fit don't compute them anew, but never
    shuffled: a task writes them as they come and holds few at a time. Spread them over the
    cluster while they are still narrow. The fit never forms the d x d covariance.
    """
    scores, _ = reduce.reduce(materialise(rows), column, k, method="distributed")
    return scores.drop(column)


def pca_fit_randomized(spark: SparkSession, data_dir: str, oversample: int = 10,
                       power_iterations: int = 4, seed: int = 42) -> DataFrame:
    """Approximate the six leading axes by a randomised range finder (Halko et al. 2011).

    Each power iteration is one distributed pass: every task multiplies its
    rows by the current d x l basis and sums the d x l products, so the driver
    holds d x l numbers however many rows there are.
    """
    model = randomized_fit(usable_feature_rows(spark, data_dir), "features", K, oversample, power_iterations, seed)
    return reduce.loadings_frame(spark, model)


def randomized_fit(df: DataFrame, column: str, k: int, oversample: int = 10,
                   power_iterations: int = 4, seed: int = 42) -> reduce.ReductionModel:
    """Randomised subspace iteration on the centred, scaled vectors of ``df``."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    vec = df.select(array_to_vector(F.col(column)).alias("v"))
    stats = vec.select(Summarizer.metrics("count", "mean", "std").summary(F.col("v")).alias("s")).first()["s"]
    n = int(stats["count"])
    if n < 2:
        raise reduce.ReductionError(f"need at least 2 rows to fit, got {n}")
    mean = np.asarray(stats["mean"].toArray(), dtype=float)
    std = np.nan_to_num(np.asarray(stats["std"].toArray(), dtype=float), nan=0.0)
    d = len(std)
    if k > d:
        raise reduce.ReductionError(f"k = {k} exceeds the vector width {d}")
    width = min(d, k + oversample)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((d, width)))[0]
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(reduce.covariance_times(df, column, n, mean, std, basis))[0]
    small = basis.T @ reduce.covariance_times(df, column, n, mean, std, basis)
    values, vecs = np.linalg.eigh((small + small.T) / 2)
    order = np.argsort(values)[::-1][:k]
    axes = reduce.sign_fixed(basis @ vecs[:, order])
    return reduce.ReductionModel(std, axes, np.maximum(values[order], 0.0), float(np.count_nonzero(std > 0)), n)
