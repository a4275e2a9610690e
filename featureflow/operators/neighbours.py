"""Approximate nearest neighbours: k-means cells, the nearest few of which are searched exactly.

Rows are dealt to the cell whose centre is nearest. A query looks into its nearest cells only,
so the work for each grows with the size of a cell, about the square root of the table, and
never with the table. Inside the cells distances are exact. Queries and rows of one cell travel
in blocks, and a large cell is cut into many, so that it doesn't end up in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from featureflow.session import materialise

#: Rows in a block, on average.
BLOCK = 500

#: Rows for each cell that the centres are fitted on.
SAMPLE = 200


@dataclass(frozen=True)
class Cells:
    """Centres of cells and the number of rows in each."""

    centres: np.ndarray
    sizes: np.ndarray

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Cells of each vector, the nearest first."""
        return (np.einsum("cd,cd->c", self.centres, self.centres) - 2 * vectors @ self.centres.T).argsort(axis=1, kind="stable")


def _cells_column(cells: Cells, probes: int, rows: int):
    """The ``probes`` nearest cells of a vector, and more while these hold fewer than ``rows`` rows."""

    @pandas_udf("array<int>")
    def probed(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        order = cells.nearest(np.stack(vectors.to_numpy()).astype(float))
        held = np.cumsum(cells.sizes[order], axis=1)
        counts = np.maximum(probes, 1 + (held < rows).sum(axis=1))
        return pd.Series([o[:n].astype(np.int32) for o, n in zip(order, counts)])

    return probed


def _blocks(rows: DataFrame, sizes: np.ndarray, ids: str, vectors: str) -> DataFrame:
    """Rows (id, features, cell) as blocks of about ``BLOCK``, by cell."""
    parts = F.element_at(F.lit((sizes // BLOCK + 1).tolist()), F.col("cell") + 1)
    part = F.pmod(F.xxhash64("id"), parts)
    packed = rows.groupBy("cell", part).agg(F.collect_list(F.struct("id", "features")).alias("rows"))
    return packed.select("cell", F.col("rows.id").alias(ids), F.col("rows.features").alias(vectors))


def build_cells(others: DataFrame, cells: int | None = None, seed: int = 42) -> tuple[Cells, DataFrame]:
    """Cells fitted on a sample of ``others`` (id, features), and all rows with their ``cell``.

    By default their number is the square root of that of the rows. The centres are fitted on
    about ``SAMPLE`` rows for each cell, copies left out; every row is then dealt to a cell.
    """
    n = others.count()
    cells = cells or max(1, math.isqrt(n))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(n // (cells * SAMPLE), 1))) == 0
    sample = materialise(others.where(drawn).select("features").distinct())
    cells = min(cells, sample.count())
    if cells > 1:
        vectors = sample.select(array_to_vector(F.col("features")).alias("features"))
        centres = np.array(KMeans(k=cells, seed=seed, maxIter=10, initSteps=2).fit(vectors).clusterCenters())
    else:
        centres = np.zeros((1, others.select(F.size("features")).first()[0]))
    index = Cells(centres, np.ones(len(centres)))
    dealt = materialise(others.withColumn("cell", _cells_column(index, 1, 0)("features")[0]))
    sizes = np.zeros(len(index.centres), np.int64)
    for row in dealt.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    return Cells(index.centres, sizes), dealt


def nearest_neighbours(queries: DataFrame, others: DataFrame, k: int = 5, probes: int = 12, cells: int | None = None) -> DataFrame:
    """The ``k`` nearest rows of ``others`` to every query: ``id``, ``rank``, ``match``, ``distance``.

    Both tables have a unique ``id`` and ``features`` of one length. A query's ``probes``
    nearest cells are searched, and more while they hold fewer than ``k`` rows, so it only gets
    fewer than ``k`` if there are fewer. Distances are exact; a neighbour in another cell may
    be missed. ``others`` must be materialised.
    """
    schema = "id string, match string, distance double"
    if others.isEmpty():
        return others.sparkSession.createDataFrame([], schema).select("id", F.lit(1).alias("rank"), "match", "distance")
    index, dealt = build_cells(others, cells)
    asked = materialise(queries.select("id", "features", F.explode(_cells_column(index, probes, k)("features")).alias("cell")))
    sizes = np.zeros(len(index.sizes), np.int64)
    for row in asked.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors, matches, others = (batch[c][row].values for c in ("ids", "vectors", "matches", "others"))
                a, b = (v.flatten().to_numpy().reshape(len(v), -1).astype(float) for v in (vectors, others))
                away = np.einsum("ij,ij->i", b, b) - 2 * a @ b.T  # up to each query's own length
                best = np.argpartition(away, min(k, len(b)) - 1, axis=1)[:, :k]
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(np.repeat(np.arange(len(a)), best.shape[1]))), matches.take(pa.array(best.ravel())),
                    pa.array(np.linalg.norm(a[:, None] - b[best], axis=2).ravel()),
                ], ["id", "match", "distance"])

    pairs = _blocks(asked, sizes, "ids", "vectors").join(_blocks(dealt, index.sizes, "matches", "others"), "cell")
    found = pairs.mapInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "match"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("id", "rank", "match", "distance")
