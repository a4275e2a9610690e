"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureflow.llm.common import sent_if_small
from featureflow.session import materialise

#: A sample is drawn in this many equal parts, so that no task ranks all rows of a label.
PARTS = 64


def fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id's decimal digits, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, per_label: bool = False) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` documents, or as many for each label.

    ``labels`` has ``doc_id`` and the label. Documents are parted by a hash of their ids, and
    of each part those with the least hashes are drawn: the draw depends on ids and labels
    alone, not on how the tables are stored. Rows without an id, label or text are left out;
    an id with several labels counts with the least.
    """
    known = labels.select("doc_id", label).dropna().groupBy("doc_id").agg(F.min(label).alias(label)).withColumn("_hash", F.xxhash64("doc_id"))
    order = Window.partitionBy(*[label] * per_label, F.pmod("_hash", F.lit(PARTS))).orderBy("_hash")
    drawn = known.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= max(1, rows // PARTS))
    drawn = materialise(drawn.select("doc_id", label))
    return materialise(docs.select("doc_id", "text").dropna().join(sent_if_small(drawn), "doc_id").select("doc_id", "text", label))
