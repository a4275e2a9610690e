"""Hard negatives for contrastive training, scored by the method of the Four Russians.

An anchor's components are taken in groups of eight. For each group a table holds the sums of
all 256 subsets. A candidate's integer components are stored as bit planes: one byte for each
group and binary digit, telling which of the eight components have that digit. The byte looks
up a subset sum, and adding these up while shifting from the highest digit down gives the
exact inner product without a multiplication.

A positive is a near row of the anchor's label. Its negatives are the best rows of other labels
that score almost as high, but not higher: those above may well be unlabelled positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureflow.llm.vector_blocks import QUERY_ROWS, ROWS, first_of_each, grid_shape, in_rows, integer_vectors, meetings, packed
from featureflow.session import materialise

GROUP = 8


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): for every byte, the sum of the components whose bits it has."""
    groups = anchors.reshape(len(anchors), -1, GROUP).transpose(1, 2, 0)
    sums = np.zeros((groups.shape[0], 1, len(anchors)), np.int64)
    for component in range(GROUP):
        sums = np.concatenate([sums, sums + groups[:, component, None]], axis=1)
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """(digits, rows, groups): bytes of the components' digits in two's complement, the highest first."""
    digits = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((vectors >> d & 1).astype(bool), axis=1, bitorder="little") for d in reversed(range(digits))])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(rows, anchors): exact inner products, by table lookups, shifts and additions."""
    total = np.zeros((planes.shape[1], sums.shape[2]), np.int64)
    for place, plane in enumerate(planes):
        total <<= 1
        for group, table in enumerate(sums):
            if place:
                total += table[plane[:, group]]
            else:  # the highest digit of a negative number stands for a negative value
                total -= table[plane[:, group]]
    return total


def _with_planes(width: int):
    """Store the vectors of each block as bit planes."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_rows(batches):
            planes = bit_planes(block["vector"].reshape(-1, width))
            yield pa.RecordBatch.from_pydict({"vec_id": [block["vec_id"]], "label": [block["label"]], "planes": [planes.tobytes()]})

    return convert


def _scored(pair: dict, width: int) -> np.ndarray:
    planes = np.frombuffer(pair["planes"], np.uint8).reshape(-1, len(pair["vec_id"]), width // GROUP)
    return scores(subset_sums(pair["anchor_vectors"].reshape(-1, width)), planes)


def _first(found: DataFrame, k: int, *keys: str, score: str, other: str) -> DataFrame:
    """Add ``rank`` to each key's ``k`` rows of highest score and drop the rest."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _find_positives(width: int, k: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in in_rows(batches):
            total = _scored(pair, width)
            wanted = (pair["label"][:, None] == pair["anchor_labels"]) & (pair["vec_id"][:, None] != pair["anchor_ids"])
            rows, anchors = np.nonzero(wanted)
            found = total[rows, anchors]
            best = first_of_each(anchors, found, pair["vec_id"][rows], k)
            yield pa.RecordBatch.from_pydict({"anchor_id": pair["anchor_ids"][anchors[best]], "positive_id": pair["vec_id"][rows[best]], "positive_score": found[best]})

    return find


def _find_negatives(width: int, positives: int, k: int, least_percent: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in in_rows(batches):
            total = _scored(pair, width)
            ids, limits = (pair[c].reshape(-1, positives) for c in ("positive_ids", "positive_scores"))
            lowest = np.where(limits >= 0, limits, np.iinfo(np.int64).max // 200).min(axis=1)
            wanted = (100 * total >= least_percent * lowest) & (total <= limits.max(axis=1)) & (pair["label"][:, None] != pair["anchor_labels"])
            rows, anchors = np.nonzero(wanted)
            found = total[rows, anchors]
            for place in range(positives):
                limit = limits[anchors, place]
                fits = np.flatnonzero((least_percent * limit <= 100 * found) & (found <= limit))
                best = fits[first_of_each(anchors[fits], found[fits], pair["vec_id"][rows[fits]], k)]
                yield pa.RecordBatch.from_pydict({
                    "anchor_id": pair["anchor_ids"][anchors[best]], "positive_id": ids[anchors[best], place],
                    "negative_id": pair["vec_id"][rows[best]], "positive_score": limit[best], "negative_score": found[best],
                })

    return find


def mine_hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and positive, the nearest first.

    ``table`` has ``vec_id``, ``embedding`` and ``label``; a component x counts as
    floor(scale * x), and a row's score is its inner product with the anchor. ``is_anchor`` is
    a condition on ``vec_id``. An anchor's positives are the ``positives`` other rows of its
    label that score highest. For each, the result has up to ``negatives`` rows of other labels
    that score no higher, and no less than ``least_percent`` of it: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``. Ties go
    to the smaller id. A positive that scores below zero has no negatives.

    Rows with a null in a column, or a null or non-finite component, take no part. Rows that
    share an id count once, with the least vector. A shorter vector counts as if zeros followed.
    """
    vectors = materialise(integer_vectors(table, scale, "label"))
    size = vectors.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = -(-max(size["width"] or 0, 1) // GROUP) * GROUP
    shape = grid_shape(size["anchors"], size["rows"])
    wide = {"vector": (width, 0), "positive_ids": (positives, -1), "positive_scores": (positives, -1)}
    blocks = materialise(packed(vectors, ROWS, wide).mapInArrow(_with_planes(width), "vec_id array<bigint>, label array<bigint>, planes binary"))
    parts = max(-(-size["anchors"] // QUERY_ROWS), 1)
    anchors = vectors.where(is_anchor).select(F.col("vec_id").alias("anchor_ids"), F.col("label").alias("anchor_labels"), F.col("vector").alias("anchor_vectors"))
    wide["anchor_vectors"] = wide.pop("vector")

    met = meetings(materialise(packed(anchors.repartition(parts), QUERY_ROWS, wide)), blocks, shape)
    found = met.mapInArrow(_find_positives(width, positives), "anchor_id long, positive_id long, positive_score long")
    found = _first(found, positives, "anchor_id", score="positive_score", other="positive_id")
    lists = found.groupBy("anchor_id").agg(*(F.collect_list(c).alias(f"{c}s") for c in ("positive_id", "positive_score")))

    limited = anchors.join(lists, F.col("anchor_ids") == F.col("anchor_id")).drop("anchor_id")
    met = meetings(materialise(packed(limited.repartition(parts), QUERY_ROWS, wide)), blocks, shape)
    found = met.mapInArrow(_find_negatives(width, positives, negatives, least_percent), "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    found = _first(found, negatives, "anchor_id", "positive_id", score="negative_score", other="negative_id")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
