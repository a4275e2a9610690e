"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A benchmark item is short and a document may be very long, so their Jaccard similarity says
little. What counts is containment: the share of the item's five-word shingles that the
document has. Items are partitioned by size, and each partition has a MinHash sketch length
of its own: the smallest hashes of an item, one more than the shingles that an item of that
size may lack. A document that contains enough of an item then has at least one hash of its
sketch, whatever the document's length. Candidates are verified by counting shared shingles
as text.

Everything is a built-in expression or a join; documents are never shuffled, only the
shingles that match.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.llm.common import sent_if_small
from featureflow.session import materialise

log = logging.getLogger("featureflow")

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def _words() -> Column:
    """Runs of letters and digits in lower case."""
    return F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"))


def _with_words(table: DataFrame) -> DataFrame:
    """Add ``words``; rows too short for a shingle go."""
    return table.withColumn("words", _words()).where(F.size("words") >= SHINGLE_WORDS)


def unsearchable_items(items: DataFrame) -> DataFrame:
    """The benchmark items that are too short to be told from ordinary prose, null texts included."""
    return items.where(F.coalesce(F.size(_words()), F.lit(0)) < SHINGLE_WORDS)


def _shingles(combine) -> Column:
    """Array of ``combine(five words)`` for every position of ``words``."""
    window = lambda i: combine(*(F.get("words", i + k) for k in range(SHINGLE_WORDS)))
    return F.transform(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS), window)


def _as_text(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def sketch_items(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """MinHash sketches of benchmark items: ``hash``, one row for each that an item has.

    An item's partition is the power of two at or above its number of distinct shingles.
    """
    hashes = F.sort_array(F.array_distinct(_shingles(F.xxhash64)))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    length = F.floor((1 - containment) * largest + 1e-9).cast("int") + 1
    return _with_words(items.select("text").distinct()).select(hashes.alias("hashes")).select(F.explode(F.slice("hashes", 1, length)).alias("hash")).distinct()


def find_contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` with their ``containment`` where it reaches the threshold.

    ``items`` has the columns ``item_id`` and ``text``. Items and documents of fewer than five
    words, null texts included, match nothing; the log tells how many items these are, and
    ``unsearchable_items`` which. Repeated rows count once; rows that share an id
    but not a text are one document, or several versions of an item of which the best counts.
    Rows without an id aren't searched.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    items = items.select("item_id", "text").distinct()
    if short := unsearchable_items(items).count():
        log.warning("%d benchmark items have fewer than %d words and aren't searched", short, SHINGLE_WORDS)
    sketches = sent_if_small(materialise(sketch_items(items, containment)))
    found = _with_words(docs).select("doc_id", F.explode(_shingles(F.xxhash64)).alias("hash")).join(sketches, "hash")
    candidates = sent_if_small(materialise(found.select("doc_id").distinct()))

    shingles = F.array_distinct(_shingles(_as_text))
    parts = _with_words(items).select("item_id", F.xxhash64("text").alias("version"), shingles.alias("shingles"))
    parts = materialise(parts.select("item_id", "version", F.size("shingles").alias("of"), F.explode("shingles").alias("shingle")))
    suspects = _with_words(docs.join(candidates, "doc_id", "left_semi")).select("doc_id", F.explode(shingles).alias("shingle"))
    shared = suspects.join(sent_if_small(parts), "shingle").distinct().groupBy("doc_id", "item_id", "version").agg((F.count("*") / F.first("of")).alias("containment"))
    return shared.where(F.col("containment") >= containment).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that contain no benchmark item, in all their columns; rows without an id stay."""
    found = materialise(find_contained_items(docs, items, containment).select("doc_id").distinct())
    return docs.join(sent_if_small(found), "doc_id", "left_anti")
