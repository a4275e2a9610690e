"""Exact search for the highest inner products, over vectors sorted by length.

A vector's inner product with a query is at most the product of their lengths, so vectors are
searched from the longest down and a query stops where no shorter one can reach its ``k``
best. Before that, vectors are turned to the principal directions of all of them (their
singular value decomposition). The first coordinates then hold most of an inner product, and
the lengths of what remains bound the rest (Cauchy-Schwarz). Pairs whose bound falls short are
dropped; the others get their exact integer score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureflow.llm.vector_blocks import QUERY_ROWS, ROWS, first_of_each, grid_shape, in_rows, integer_vectors, meetings, packed
from featureflow.session import materialise

#: Partial sums are checked after so many equal parts of the coordinates.
PARTS = 4

#: Once at most this share of the pairs is left, their exact scores are cheaper than further sums.
FEW = 1 / 32

#: Exact scores are computed for this many pairs at a time.
PAIRS_AT_ONCE = 1 << 15


def principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all rows together, as columns, those of large values first.

    Every task sums the products of its rows' components, and these sums are added up by
    their place in the matrix, so only ``width`` squared numbers reach the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for block in in_rows(batches):
            rows = block["vector"].reshape(-1, width).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"at": np.arange(width * width), "value": total.ravel()})

    sums = vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(width * width)
    for row in sums.collect():
        total[row["at"]] = row["value"]
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def _possible_pairs(queries: np.ndarray, others: np.ndarray, floors: np.ndarray, same: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs that may be among the ``k`` best of their query.

    ``others`` are sorted by falling length; ``floors`` are scores that each query's best
    reach at least, and ``same`` marks pairs of a vector with itself.
    """
    lengths, most = np.linalg.norm(others, axis=1), np.linalg.norm(queries, axis=1)
    floors = floors - 0.5 - 1e-12 * most * lengths.max(initial=0)  # exact scores are whole numbers
    others = others[: np.count_nonzero((most[:, None] * lengths >= floors[:, None]).any(axis=0))]
    sums = np.where(same[:, : len(others)], -np.inf, 0.0)
    for part in np.array_split(np.arange(queries.shape[1]), PARTS):
        end = part[-1] + 1 if len(part) else queries.shape[1]
        sums += queries[:, part] @ others[:, part].T
        rest = np.linalg.norm(queries[:, end:], axis=1)[:, None] * np.linalg.norm(others[:, end:], axis=1)
        possible = sums + rest >= floors[:, None]
        if np.count_nonzero(possible) <= FEW * possible.size:
            return np.nonzero(possible)
    if len(others) > k:
        margin = 0.5 + 1e-12 * most * lengths[0]
        possible &= sums >= (np.partition(sums, -k, axis=1)[:, -k] - margin)[:, None]
    return np.nonzero(possible & ~same[:, : len(others)])


def _best(queries: dict, others: dict, floors: np.ndarray, directions: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best pairs of two blocks: positions of queries, positions of others, and scores.

    Raises ``floors`` to the scores that ``k`` of these reach.
    """
    width = len(directions)
    own, met = queries["vector"].reshape(-1, width), others["vector"].reshape(-1, width)
    same = queries["vec_id"][:, None] == others["vec_id"]
    rows, columns = _possible_pairs(own @ directions, met @ directions, floors, same, k)
    scores = np.empty(len(rows), np.int64)
    for at in range(0, len(rows), PAIRS_AT_ONCE):
        part = slice(at, at + PAIRS_AT_ONCE)
        scores[part] = np.einsum("ij,ij->i", own[rows[part]], met[columns[part]])
    best = first_of_each(rows, scores, others["vec_id"][columns], k)
    rows, columns, scores = rows[best], columns[best], scores[best]
    full = np.flatnonzero(np.bincount(rows, minlength=len(floors)) == k)
    last = np.searchsorted(rows, full, side="right") - 1
    floors[full] = np.maximum(floors[full], scores[last])
    return rows, columns, scores


def find_highest_products(table: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` highest integer inner products of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``table`` has ``vec_id`` and ``embedding``, whose components x count as floor(scale * x).
    ``is_query`` is a condition on ``vec_id``. All other rows are candidates, ties go to the
    smaller id, and a query with fewer candidates gets them all. Rows without an id or a
    vector, and those with a null or non-finite component, take no part. Rows that share an id
    count once, with the least vector. A shorter vector counts as if zeros followed. Vectors
    whose squared length doesn't fit a long are an error.
    """
    squared = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    vectors = materialise(integer_vectors(table, scale).withColumn("squared", squared))
    size = vectors.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    shape = grid_shape(size["queries"], size["rows"])
    wide = {"vector": (width, 0)}

    longest_first = [F.desc("squared"), F.asc("vec_id")]
    sorted_rows = vectors.repartitionByRange(shape[1], *longest_first).sortWithinPartitions(*longest_first)
    blocks = materialise(packed(sorted_rows, ROWS, wide).withColumn("longest", F.sqrt(F.element_at("squared", 1))).drop("squared"))
    directions = principal_directions(blocks, width)
    first = blocks.orderBy(F.desc("longest")).limit(1).toArrow().to_batches()

    def with_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries in in_rows(batches):
            floors = np.full(len(queries["vec_id"]), -np.inf)
            for others in in_rows(first):
                _best(queries, others, floors, directions, k)
            lengths = np.linalg.norm(queries["vector"].reshape(-1, width).astype(float), axis=1)
            reach = np.divide(floors, lengths, out=np.full(len(floors), -np.inf), where=lengths > 0).min()
            yield pa.RecordBatch.from_pydict({"query_ids": [queries["vec_id"]], "query_vectors": [queries["vector"]], "floors": [floors], "reach": [reach]})

    queries = vectors.where(is_query).select("vec_id", "vector").repartition(max(-(-size["queries"] // QUERY_ROWS), 1))
    queries = packed(queries, QUERY_ROWS, wide).mapInArrow(with_floors, "query_ids array<bigint>, query_vectors array<bigint>, floors array<double>, reach double")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, np.ndarray] = {}
        for pair in in_rows(batches):
            queries = {"vec_id": pair["query_ids"], "vector": pair["query_vectors"]}
            reached = floors.setdefault(int(pair["query_ids"][0]), pair["floors"].copy())
            rows, columns, scores = _best(queries, pair, reached, directions, k)
            yield pa.RecordBatch.from_pydict({"query_id": queries["vec_id"][rows], "vec_id": pair["vec_id"][columns], "score": scores})

    # a block of vectors too short for every query of the other block isn't searched
    pairs = meetings(materialise(queries), blocks, shape, F.col("longest") * (1 + 1e-9) >= F.col("reach"))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
