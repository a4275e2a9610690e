"""Dimension reduction: validate vectors, fit a scaler and a PCA, and score every row.

The fitted model follows Spark's ``StandardScaler(withMean=False, withStd=True)`` then
``PCA``: each dimension is divided by its sample standard deviation (a constant
dimension gives 0), the principal axes come from the centred covariance of the scaled
vectors, and scores are the *uncentred* scaled vector times the axes.

Two facts keep the fit on Spark's JVM side and independent of the row count:

* The covariance of the scaled vectors equals the Pearson correlation matrix of the raw
  vectors (zero rows and columns for constant dimensions). ``Correlation.corr`` builds it
  with one partial aggregate per task and a tree reduce, so only a d x d matrix reaches
  the driver, whose size depends on the width alone.
* For vectors so wide that even d x d is too large, ``method="distributed"`` multiplies the
  covariance by a block of a few vectors again and again, always from the raw rows, and takes
  the axes from all blocks together. The number of passes is fixed. Both methods return k
  orthonormal axes, also when the rows span fewer directions; the axes beyond those have
  variance 0.

Signs are fixed so that each axis's largest-magnitude loading is positive (ties go to
the lowest index), which makes results reproducible across engines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from featureflow.functions.vectors import vector_problem


class ReductionError(ValueError):
    """The input cannot be reduced: too few rows, k above the width, or bad vectors."""


@dataclass(frozen=True)
class ReductionModel:
    """A fitted scaler and PCA.

    ``stddev`` has one entry per dimension; ``axes`` is d x k with unit columns in the
    scaled space; ``variances`` holds the k leading eigenvalues of the scaled
    covariance and ``total_variance`` its trace.
    """

    stddev: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    n_rows: int

    @property
    def width(self) -> int:
        return int(self.stddev.shape[0])

    @property
    def k(self) -> int:
        return int(self.axes.shape[1])

    def projection(self) -> np.ndarray:
        """d x k matrix mapping a raw vector straight to its scores: diag(1/s) . axes."""
        inv = np.divide(1.0, self.stddev, out=np.zeros_like(self.stddev), where=self.stddev > 0)
        return self.axes * inv[:, None]

    def shares(self) -> np.ndarray:
        """Each axis's variance as a share of the total variance (the covariance trace)."""
        if self.total_variance <= 0:
            return np.zeros_like(self.variances)
        return self.variances / self.total_variance


def sign_fixed(axes: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry (first on ties) is positive."""
    out = axes.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def tag_vectors(df: DataFrame, column: str, width: int) -> DataFrame:
    """Add ``reason``: what is wrong with the vector, or null for a valid one.

    A valid vector is non-null, exactly ``width`` long and holds only finite values.
    """
    return df.withColumn("reason", vector_problem(F.col(column), width))


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tagged rows into (valid, rejected); rejected rows keep their ``reason``.

    Materialise the tagged rows first, so that they are read and checked only once.
    """
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def _column_stats(vectors: DataFrame, vcol: str) -> tuple[int, np.ndarray]:
    row = vectors.select(Summarizer.metrics("count", "std").summary(F.col(vcol)).alias("s")).first()
    n = int(row["s"]["count"])
    std = np.nan_to_num(np.asarray(row["s"]["std"].toArray(), dtype=float), nan=0.0)
    return n, std


def _dense_axes(vectors: DataFrame, vcol: str, std: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    corr = Correlation.corr(vectors, vcol, "pearson").first()[0].toArray()
    live = std > 0
    cov = np.where(np.outer(live, live), np.nan_to_num(corr, nan=0.0), 0.0)
    np.fill_diagonal(cov, live.astype(float))
    values, vecs = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    return np.maximum(values[order], 0.0), vecs[:, order], float(np.trace(cov))


#: A wide fit multiplies the covariance by a block of so many vectors, so many times.
BLOCK_VECTORS, PASSES = 24, 8

#: Sums of several tasks that one task adds up, when blocks are summed over the cluster.
SUMS_PER_TASK = 16


def product_sums(rows: DataFrame, column: str, block: np.ndarray) -> np.ndarray:
    """The sum over all rows x of x (x . block), d x l numbers for a d x l ``block``.

    Every core sums its share of the rows. The sums are then added in a tree of tasks, and
    only the last few reach the driver.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(block)
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1).astype(float)
                total += x.T @ (x @ block)
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.size)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_buffer())
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    tasks = rows.sparkSession.sparkContext.defaultParallelism
    sums = rows.select(column).coalesce(tasks).mapInArrow(multiply, "total binary")
    while tasks > SUMS_PER_TASK:
        tasks = -(-tasks // SUMS_PER_TASK)
        sums = sums.repartition(tasks).mapInArrow(add, "total binary")
    return sum(np.frombuffer(part.as_buffer()) for part in sums.toArrow().column(0)).reshape(block.shape)


def covariance_times(rows: DataFrame, column: str, n: int, mean: np.ndarray, std: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The sample covariance of the scaled rows times ``block``, in one pass over the raw rows.

    The mean is taken out of the sums afterwards, so no centred copy of the rows is made.
    """
    inverse = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)[:, None]
    scaled = inverse * block
    return inverse * (product_sums(rows, column, scaled) - n * np.outer(mean, mean @ scaled)) / (n - 1)


def _distributed_axes(rows: DataFrame, column: str, k: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, float]:
    """(rows, std, variances, axes, total) from a block Krylov space of the scaled covariance."""
    # one task adds up the figures of all partitions, each as long as a row, so their number is bounded
    few = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    vectors = few.select(array_to_vector(F.col(column)).alias("_v"))
    stats = vectors.select(Summarizer.metrics("count", "mean", "std").summary(F.col("_v")).alias("s")).first()["s"]
    n, mean = int(stats["count"]), np.asarray(stats["mean"].toArray(), dtype=float)
    std = np.nan_to_num(np.asarray(stats["std"].toArray(), dtype=float), nan=0.0)
    _check_fit(n, k, len(std))
    space, small = np.zeros((len(std), 0)), np.zeros((0, 0))
    block = np.random.default_rng(0).standard_normal((len(std), BLOCK_VECTORS))
    for _ in range(PASSES):
        block = block[:, : len(std) - space.shape[1]]
        for _ in range(2):  # rounding leaves a little of the earlier blocks, most where nothing new is left
            block = np.linalg.qr(block - space @ (space.T @ block))[0]
        space = np.hstack([space, block])
        block = covariance_times(rows, column, n, mean, std, block)
        product = space.T @ block
        small = np.hstack([np.pad(small, ((0, len(product) - len(small)), (0, 0))), product])
        if space.shape[1] == len(std):
            break
    # column blocks hold the products with all blocks up to their own; the matrix is symmetric
    small = np.triu(small) + np.triu(small, 1).T
    values, vectors = np.linalg.eigh(small)
    return n, std, np.maximum(values[::-1][:k], 0.0), space @ vectors[:, ::-1][:, :k], float(np.count_nonzero(std > 0))


#: Widest vectors for which a fit holds a d x d matrix on the driver unless told otherwise.
DENSE_WIDTH = 4096


def fit(df: DataFrame, column: str, k: int = 6, method: str | None = None) -> ReductionModel:
    """Fit the scaler and a k-axis PCA on a column of equal-length numeric arrays.

    The input must already be validated (see ``tag_vectors``) and should be materialised,
    since the fit reads it several times. ``method`` is 'dense', which holds a d x d matrix
    on the driver, or 'distributed' for vectors too wide for that; by default the width decides.
    """
    if method not in (None, "dense", "distributed"):
        raise ValueError(f"method must be 'dense' or 'distributed', not {method!r}")
    vectors = df.select(array_to_vector(F.col(column)).alias("_v"))
    first = df.select(F.size(F.col(column))).first()
    width = int(first[0]) if first is not None else 0
    if (method or ("dense" if width <= DENSE_WIDTH else "distributed")) == "dense":
        n, std = _column_stats(vectors, "_v")
        _check_fit(n, k, width)
        variances, axes, total = _dense_axes(vectors, "_v", std, k)
    else:
        if width == 0:
            _check_fit(0, k, width)
        n, std, variances, axes, total = _distributed_axes(df, column, k)
    return ReductionModel(std, sign_fixed(axes), variances, total, n)


def _check_fit(n: int, k: int, width: int) -> None:
    if n < 2:
        raise ReductionError(f"need at least 2 rows to fit, got {n}")
    if k > width:
        raise ReductionError(f"k = {k} exceeds the vector width {width}")


def scores_column(model: ReductionModel, column: str) -> Column:
    """A column of k doubles: the raw vector's scores under ``model`` (Arrow-batched NumPy)."""
    weights = model.projection()

    @pandas_udf(ArrayType(DoubleType()))
    def project(batch: pd.Series) -> pd.Series:
        if len(batch) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(batch.to_numpy()).astype(np.float64)
        return pd.Series(list(x @ weights))

    return project(F.col(column))


def fit_scaler(df: DataFrame, column: str) -> StandardScalerModel:
    """The sample deviation of every dimension, 0 for a single row; fails without any row."""
    if df.isEmpty():
        raise ReductionError("no rows to fit a scaler on")
    return StandardScaler(inputCol="_vector", outputCol="_scaled").fit(to_vector(df.select(column), column, "_vector"))


def scale(df: DataFrame, scaler: StandardScalerModel, column: str, out: str = "scaled") -> DataFrame:
    """Add the vector divided by the fitted deviations, 0 where a deviation is 0."""
    scaled = scaler.transform(to_vector(df, column, "_vector"))
    return scaled.withColumn(out, from_vector("_scaled")).drop("_vector", "_scaled")


def project(df: DataFrame, model: ReductionModel, column: str, prefix: str = "pc") -> DataFrame:
    """Append ``pc1..pck`` score columns to every row of ``df``."""
    scored = df.withColumn("_scores", scores_column(model, column))
    return scored.select(
        *df.columns, *[F.col("_scores")[i].alias(f"{prefix}{i + 1}") for i in range(model.k)]
    )


def reduce(df: DataFrame, column: str, k: int = 6, method: str | None = None) -> tuple[DataFrame, ReductionModel]:
    """Fit on ``df`` and return every row with its scores, plus the fitted model."""
    model = fit(df, column, k, method)
    return project(df, model, column), model


def loadings_frame(spark: SparkSession, model: ReductionModel) -> DataFrame:
    """The axes as rows (component 1..k, dim 0..d-1, loading)."""
    rows = [(j + 1, i, float(model.axes[i, j])) for j in range(model.k) for i in range(model.width)]
    schema = StructType([StructField("component", IntegerType()), StructField("dim", IntegerType()),
                         StructField("loading", DoubleType())])
    return spark.createDataFrame(rows, schema)


def variance_frame(spark: SparkSession, model: ReductionModel) -> DataFrame:
    """Per component: its variance (eigenvalue) and share of the total variance."""
    shares = model.shares()
    rows = [(j + 1, float(model.variances[j]), float(shares[j])) for j in range(model.k)]
    schema = StructType([StructField("component", IntegerType()), StructField("variance", DoubleType()),
                         StructField("share", DoubleType())])
    return spark.createDataFrame(rows, schema)


def stddev_frame(spark: SparkSession, stddev: np.ndarray) -> DataFrame:
    """Per dimension: the fitted sample standard deviation."""
    schema = StructType([StructField("dim", IntegerType()), StructField("stddev", DoubleType())])
    return spark.createDataFrame([(i, float(s)) for i, s in enumerate(stddev)], schema)


def to_vector(df: DataFrame, column: str, out: str = "vector") -> DataFrame:
    """Replace a float-array column by a dense ML vector of doubles, in the JVM."""
    return df.withColumn(out, array_to_vector(F.col(column)))


def from_vector(column: str) -> Column:
    """A dense ML vector as an array of doubles."""
    return vector_to_array(F.col(column))
