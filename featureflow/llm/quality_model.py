"""Quality classifier: a Gaussian kernel over document statistics, by random Fourier features.

A text is described by a few ratios. Random cosines of these approximate a Gaussian kernel,
so a linear model on them separates what the kernel would. The model is a ridge regression:
every partition sums its part of the normal equations, and only these sums meet. Isotonic
regression on documents that the fit hasn't seen turns raw scores into probabilities.
"""

from __future__ import annotations

import math
import pickle
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.llm.common import map_texts, slices
from featureflow.llm.samples import labelled_sample
from featureflow.session import ship_package

COSINES = 256
#: Distance, in the statistics' units, over which the kernel falls to 0.6.
REACH = 0.7
RIDGE = 1e-2
SEED = 7

#: The normal equations are summed in this many partitions.
PARTITIONS = 8

_BYTE_CLASSES = [string.ascii_uppercase, string.digits, ".,;:'\"()-", "!?", "#*$%&|<>@{}[]\\^_~=+/"]
_IN_CLASS = np.array([[chr(b) in c for c in _BYTE_CLASSES] for b in range(256)], float)


def text_statistics(text: str | None) -> list[float]:
    """Ratios of a text, most of them between 0 and 1; all zero if it has no word.

    Shares of kinds of characters, length and variety of words, variety and length of lines,
    how well the text compresses, and its length.
    """
    words = text.split() if text else []
    if not words:
        return [0.0] * (len(_BYTE_CLASSES) + 7)
    data = text.encode()
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _IN_CLASS / len(data)
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    return [
        *np.sqrt(shares),
        min(len(text) / len(words) / 10, 3.0),
        len(set(words)) / len(words),
        len(set(lines)) / len(lines),
        math.log(len(words) / len(lines) + 1) / 5,
        sum(len(w) <= 3 for w in words) / len(words),
        min(len(zlib.compress(data, 1)) / len(data), 1.5),
        math.log(len(words)) / 10,
    ]


def kernel_features(statistics: np.ndarray) -> np.ndarray:
    """A constant, the statistics, and random cosines of them whose products approximate the kernel."""
    random = np.random.default_rng(SEED)
    directions = random.normal(scale=1 / REACH, size=(statistics.shape[1], COSINES))
    cosines = np.cos(statistics @ directions + random.uniform(0, 2 * np.pi, COSINES)) * math.sqrt(2 / COSINES)
    return np.hstack([np.ones((len(statistics), 1)), statistics, cosines])


def _sum_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for part in slices(batch, column=0):
            features = kernel_features(np.array([text_statistics(t) for t in part.column(0).to_pylist()]))
            total += features.T @ np.column_stack([features, part.column(1).to_numpy()])
    if np.ndim(total):
        yield pa.RecordBatch.from_pydict({"sums": [total.ravel()]})


def _score_raw(payload: bytes):
    weights = pickle.loads(payload)
    return lambda texts: [kernel_features(np.array([text_statistics(t) for t in texts])) @ weights]


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the kernel features, and raw scores with the probabilities they stand for.

    At most ``rows`` labelled documents are drawn; a quarter of them calibrates. If none has
    a label, every text scores 0.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, rows).withColumn(label, F.col(label).cast("double"))
    calibrates = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(4)) == 0
    fitted = sample.where(~calibrates).select("text", label).repartition(PARTITIONS)
    sums = [np.array(r["sums"]) for r in fitted.mapInArrow(_sum_equations, "sums array<double>").collect()]
    if not sums:
        return np.zeros(len(kernel_features(np.array([text_statistics(None)]))[0])), np.zeros(1), np.zeros(1)
    total = sum(sums)
    size = round((math.sqrt(4 * len(total) + 1) - 1) / 2)
    equations = total.reshape(size, size + 1)
    weights = np.linalg.solve(equations[:, :-1] + RIDGE * np.eye(size), equations[:, -1])

    held = sample.where(calibrates)
    scored = map_texts(held if held.head(1) else sample, _score_raw, pickle.dumps(weights), {"raw": pa.float64()}).join(sample.select("doc_id", label).distinct(), "doc_id")
    calibration = IsotonicRegression(featuresCol="raw", labelCol=label).fit(scored)
    return weights, calibration.boundaries.toArray(), calibration.predictions.toArray()


def _score(payload: bytes):
    weights, boundaries, probabilities = pickle.loads(payload)
    raw = _score_raw(pickle.dumps(weights))
    return lambda texts: [np.clip(np.interp(raw(texts)[0], boundaries, probabilities), 0, 1)]


def score_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray], threshold: float = 0.3) -> DataFrame:
    """One row per document: ``score``, the probability of label 1, and ``predicted``, 1 from the threshold on.

    Null and empty texts are scored as a text without a word.
    """
    return map_texts(docs, _score, pickle.dumps(model), {"score": pa.float64()}).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
