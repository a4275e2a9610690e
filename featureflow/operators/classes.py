"""Classes in feature space: their means, linear classifiers, and the mean nearest to a row.

Classes are folders, so there are few enough for one vector of each to reach the driver.
Everything about them comes from sums that every task computes over its own rows.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from featureflow.functions import paths
from featureflow.operators.reduce import product_sums

#: Shares of a round covariance mixed into the classes' common one. With 1, the first, a row
#: simply gets the class whose mean is nearest.
ROUNDNESS = (1.0, 0.5, 0.2, 0.05, 0.01)

#: Scores closer than this share of the largest count as equal, whatever order sums were added in.
TIE = 1e-9


class NoTrainingRowsError(ValueError):
    """There is nothing to learn the classes from."""


@pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form (NFC), so that both spellings of an accent are one class."""
    return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", n))


def in_class_folders(rows: DataFrame, root: str) -> DataFrame:
    """Rows whose ``path`` lies directly in a class folder of a split, with ``split`` and ``label``."""
    found = rows.where(paths.depth_below("path", root) == 3).withColumns({
        "split": paths.split_from_path("path", root), "label": composed(paths.label_from_path("path")),
    })
    return found.where(F.col("split").isin("Training", "Test"))


@dataclass(frozen=True)
class LinearClassifier:
    """Gives a row the label with the greatest ``row . weights + offset``; ties go to the first label."""

    labels: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, features: Column | str) -> Column:
        labels, weights, offsets = np.array(self.labels, object), self.weights, self.offsets

        @pandas_udf(StringType())
        def predicted(batch: pd.Series) -> pd.Series:
            if not len(batch):
                return pd.Series([], dtype=object)
            scores = np.stack(batch.to_numpy()).astype(float) @ weights + offsets
            near = scores >= scores.max(axis=1, keepdims=True) - TIE * np.abs(scores).max(axis=1, keepdims=True)
            return pd.Series(labels[near.argmax(axis=1)])

        return predicted(features)


def nearest_mean(labels: list[str], means: np.ndarray, metric: np.ndarray | None = None) -> LinearClassifier:
    """The classifier that picks the nearest row of ``means``; ``metric`` is the inverse covariance that measures."""
    weights = means.T if metric is None else metric @ means.T
    return LinearClassifier(labels, weights, -0.5 * np.einsum("cd,dc->c", means, weights))


def class_sums(rows: DataFrame, column: str, *keys: str) -> pd.DataFrame:
    """Number of rows and sum of their vectors for every value of ``keys``, sorted by them."""
    summary = Summarizer.metrics("count", "sum").summary(array_to_vector(F.col(column))).alias("s")
    found = rows.groupBy(*keys).agg(summary).select(*keys, "s.count", "s.sum").collect()
    table = pd.DataFrame([(*r[:-1], r[-1].toArray()) for r in found], columns=[*keys, "n", "sum"])
    return table.sort_values(list(keys), ignore_index=True)


def _discriminants(sums: pd.DataFrame, products: np.ndarray) -> list[LinearClassifier]:
    """One classifier for each of ``ROUNDNESS``, from the classes' sums and the sum of all x xᵀ."""
    n = sums["n"].to_numpy(float)
    means = np.stack(sums["sum"]) / n[:, None]
    within = (products - (means.T * n) @ means) / max(n.sum() - len(n), 1)
    size = np.trace(within) / len(within)
    if size <= 0:  # no class has two different rows
        return [nearest_mean(sums["label"].tolist(), means)] * len(ROUNDNESS)
    mixed = ((1 - share) * within + share * size * np.eye(len(within)) for share in ROUNDNESS)
    return [nearest_mean(sums["label"].tolist(), means, np.linalg.inv(m)) for m in mixed]


def fit_classes(training: DataFrame, column: str = "features") -> LinearClassifier:
    """Learn linear discriminants from ``path``, ``label`` and a column of equally long arrays.

    The classes share one covariance, mixed with a round one. How much of it is decided on a
    fifth of the rows, chosen by their paths, that a first fit leaves out; the last fit uses
    all rows. ``training`` must be materialised.
    """
    if training.isEmpty():
        raise NoTrainingRowsError("no training rows to learn classes from")
    width = training.select(F.size(column)).first()[0]
    parted = training.withColumn("held", F.pmod(F.xxhash64("path"), F.lit(5)) == 0)
    products = [product_sums(parted.where(held), column, np.eye(width)) for held in ("held", "NOT held")]
    sums = class_sums(parted, column, "label", "held")
    everything = sums.groupby("label", as_index=False).agg(n=("n", "sum"), sum=("sum", "sum"))
    final = _discriminants(everything, products[0] + products[1])
    known = sums[~sums["held"].astype(bool)]
    if known.empty:
        return final[0]
    tried = _discriminants(known, products[1])
    right = parted.where("held").agg(*(F.count_if(t.predict(column) == F.col("label")) for t in tried)).first()
    return final[int(np.argmax(right))]
