"""Shared pieces of the text operators: word patterns and Arrow-batched text functions.

Every operator takes a table with the columns ``doc_id`` and ``text``; further columns
are ignored, so a clashing name cannot reach the result.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from featureflow.session import ship_package

#: Words are runs of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Texts handed to a function at once: at most this many rows and about this many bytes.
SLICE_ROWS = 512
SLICE_BYTES = 4 << 20

#: A table whose values take at most so many bytes is small enough to send to every executor.
BROADCAST_BYTES = 32 << 20


def _value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        size = 8 * F.size(field.name)
    else:
        size = F.octet_length(field.name) if isinstance(field.dataType, StringType) else F.lit(8)
    return 8 + F.greatest(size, F.lit(0))


def sent_if_small(table: DataFrame) -> DataFrame:
    """Mark a materialised table of numbers, texts and arrays of numbers for broadcast if it is small.

    Joins shuffle it otherwise.
    """
    total = table.agg(F.sum(sum(map(_value_bytes, table.schema))).alias("bytes")).first()["bytes"]
    return F.broadcast(table) if (total or 0) <= BROADCAST_BYTES else table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file in ``folder`` (default: the TOKENIZER_DIR variable)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Remembered(dict):
    """Values of a function by argument, for the arguments used lately.

    When ``size`` new ones have come in, the older half is forgotten. Long arguments are
    computed each time, so the memory has a bound.
    """

    LONGEST = 64

    def __init__(self, compute: Callable, size: int):
        super().__init__()
        self._compute, self._size, self._older = compute, size, {}

    def __missing__(self, key: str):
        if (value := self._older.get(key)) is None:
            value = self._compute(key)
        if len(key) <= self.LONGEST:
            if len(self) >= self._size:
                self._older = dict(self)
                self.clear()
            self[key] = value
        return value


def slices(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part's texts take a bounded amount of memory.

    A single text longer than the bound forms a part of its own.
    """
    start = 0
    while start < batch.num_rows:
        rows = min(SLICE_ROWS, batch.num_rows - start)
        while rows > 1 and batch.column(column).slice(start, rows).nbytes > SLICE_BYTES:
            rows //= 2
        yield batch.slice(start, rows)
        start += rows


@functools.lru_cache(maxsize=2)
def _prepared(make: Callable, payload: bytes) -> Callable:
    """Built once per worker process: workers are reused from task to task."""
    return make(payload)


def _apply(make: Callable, payload: bytes, schema: pa.Schema, batches: Iterator[pa.RecordBatch]):
    function = _prepared(make, payload)
    for batch in batches:
        for part in slices(batch):
            columns = function(part.column(1).to_pylist())
            arrays = [part.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:], strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema([pa.field("doc_id", part.column(0).type), *list(schema)[1:]]))


def map_texts(docs: DataFrame, make: Callable[[bytes], Callable], payload: bytes, columns: dict[str, pa.DataType]) -> DataFrame:
    """One row per document: ``doc_id`` and what a text function returns for its text.

    ``make(payload)`` builds the function on the workers. It takes a list of texts (null
    as None) and returns one sequence per entry of ``columns``.
    """
    from pyspark.sql.pandas.types import from_arrow_type
    from pyspark.sql.types import StructField, StructType

    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    schema = pa.schema([pa.field("doc_id", pa.null()), *(pa.field(n, t) for n, t in columns.items())])
    result = StructType([rows.schema["doc_id"], *(StructField(n, from_arrow_type(t)) for n, t in columns.items())])
    return rows.mapInArrow(functools.partial(_apply, make, payload, schema), result)
