"""Integer vectors packed into blocks, and a grid on which blocks of queries meet all others.

Scoring every query against every vector is a matrix product. Rows are packed into blocks of
a fixed number of vectors, and blocks are dealt over a grid: a query block goes to every
column of its row, another block to every row of its column. Each pair of blocks meets in
one place, and a place's share of the work has a bound, whatever the number of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.session import ship_package

#: Vectors in a block of queries and in any other block.
QUERY_ROWS = 256
ROWS = 1000

#: A place of the grid scores about so many pairs of vectors, unless that makes too many places.
PAIRS = 4_000_000
MOST_PLACES = 50_000


def integer_vectors(table: DataFrame, scale: int, *columns: str) -> DataFrame:
    """``vec_id``, ``columns`` and ``vector``: each component x of ``embedding`` as floor(scale * x).

    Rows with a null in any of these, or with a null or non-finite component, are left out.
    Rows that share an id count once, with the least vector.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = table.select("vec_id", *columns, "embedding").dropna().where(usable).select("vec_id", F.struct(vector.alias("vector"), *columns).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _dense(lists: pa.ListArray, width: int, fill: int) -> np.ndarray:
    """Lists of up to ``width`` integers as the rows of a matrix, filled up at their ends."""
    sizes = np.diff(lists.offsets.to_numpy())
    dense = np.full((len(lists), width), fill, np.int64)
    dense[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return dense


def packed(table: DataFrame, rows: int, widths: dict[str, tuple[int, int]]) -> DataFrame:
    """Blocks of up to ``rows`` consecutive rows: an array of each column's values.

    ``widths`` gives, for columns of lists, the length that all are brought to and the
    value that fills them up. All columns hold integers.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                values = (_dense(c, *widths[n]).ravel() if n in widths else c.to_numpy() for n, c in zip(part.schema.names, part.columns, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.list_(pa.int64())) for v in values], part.schema.names)

    ship_package(table.sparkSession)
    return table.mapInArrow(pack, ", ".join(f"`{c}` array<bigint>" for c in table.columns))


def grid_shape(queries: int, others: int) -> tuple[int, int]:
    """Rows and columns of the grid for so many vectors.

    Query blocks are copied once a column and other blocks once a row, so the least data moves
    when both make about the same volume.
    """
    places = min(max(queries * others // PAIRS, 1), MOST_PLACES)
    columns = max(math.ceil(math.sqrt(places * others / max(queries, 1))), 1)
    return math.ceil(places / columns), columns


def meetings(queries: DataFrame, others: DataFrame, shape: tuple[int, int], on: Column | None = None) -> DataFrame:
    """Every pair of a query block and another block, side by side; with ``on``, those for which it holds.

    Both tables must be materialised, as a block's place follows from where it is stored.
    """
    rows, columns = shape
    number = lambda size: F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(size)).cast("int")
    every = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    left = queries.withColumn("grid_row", number(rows)).withColumn("grid_column", every(columns))
    right = others.withColumn("grid_column", number(columns)).withColumn("grid_row", every(rows))
    pairs = left.join(right, ["grid_row", "grid_column"]).drop("grid_row", "grid_column")
    return pairs if on is None else pairs.where(on)


def in_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The arrays of each row, by column."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {n: c[i].values.to_numpy() if pa.types.is_list(c.type) else c[i].as_py() for n, c in zip(batch.schema.names, batch.columns, strict=True)}


def first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of every group's ``k`` highest scores, ties by the smaller id, group by group."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]
