"""Operators over the publication bucket: its listing and its change notifications.

Keys are compared as exact strings throughout. Change notifications are delivered at
least once and out of order; the greatest ``sequencer`` of a key decides its state.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from featureflow.functions import paths

EVENT_ID = ["request_id", "object_key", "sequencer"]


def missing_keys(sources: DataFrame, listing: DataFrame) -> DataFrame:
    """Sources whose ``key`` is absent from the bucket listing (a left-anti join)."""
    return sources.join(listing.select("key").distinct(), "key", "left_anti")


def sync_plan(sources: DataFrame, listing: DataFrame) -> DataFrame:
    """Mark every source 'skipped' if its key is listed, else 'uploaded'."""
    listed = listing.select("key").distinct().withColumn("_listed", F.lit(True))
    return sources.join(listed, "key", "left").withColumn(
        "action", F.when(F.col("_listed"), F.lit("skipped")).otherwise(F.lit("uploaded"))
    ).drop("_listed")


def verify_published(sources: DataFrame, listing: DataFrame) -> DataFrame:
    """Per source: 'missing', 'match' (same size) or 'size_mismatch' against the listing."""
    listed = listing.select("key", F.col("size").alias("_listed_size"))
    return sources.join(listed, "key", "left").withColumn(
        "status",
        F.when(F.col("_listed_size").isNull(), F.lit("missing"))
        .when(F.col("_listed_size") == F.col("length"), F.lit("match"))
        .otherwise(F.lit("size_mismatch")),
    ).drop("_listed_size")


@pandas_udf(StringType())
def fold_key(keys: pd.Series) -> pd.Series:
    """NFC-normalised, lower-cased key: the spelling under which two keys clash."""
    return keys.map(lambda k: None if k is None else unicodedata.normalize("NFC", k).lower())


def key_conflicts(sources: DataFrame, listing: DataFrame) -> DataFrame:
    """Sources whose key differs from another source or listed key only by case or Unicode form.

    Keys are grouped by their folded spelling; only groups with more than one distinct
    key survive, and those are tiny, so collecting a group's keys is bounded.
    """
    all_keys = sources.select("key").union(listing.select("key")).distinct().withColumn("_fold", fold_key("key"))
    groups = (
        all_keys.groupBy("_fold")
        .agg(F.collect_set("key").alias("_group"))
        .where(F.size("_group") > 1)
    )
    clashes = groups.select("_group", F.explode("_group").alias("key")).select(
        "key", F.array_sort(F.array_remove(F.col("_group"), F.col("key"))).alias("clash_with")
    )
    return sources.join(clashes, "key").select(*sources.columns, "clash_with")


def store_usage(listing: DataFrame) -> DataFrame:
    """Objects, bytes and latest upload per top-level prefix and storage class."""
    return (
        listing.withColumn("prefix", paths.top_level_prefix("key"))
        .groupBy("prefix", "storage_class")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("size").cast("bigint").alias("bytes"),
            F.max("last_modified").alias("last_upload"),
        )
    )


def decode_event_keys(events: DataFrame) -> DataFrame:
    """Each distinct encoded ``object_key`` with its decoded ``key``."""
    return events.select("object_key").distinct().withColumn("key", paths.decode_url_key("object_key"))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per real event (request_id, object_key, sequencer), with its deliveries.

    Fields come from the earliest delivery; partial aggregation collapses redeliveries
    inside each map task before the shuffle.
    """
    first = F.min_by(
        F.struct("event_name", "event_time", "size", "etag", "bucket"), F.col("received_at")
    )
    return (
        events.groupBy(*EVENT_ID)
        .agg(
            first.alias("_first"),
            F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).cast("int").alias("deliveries"),
        )
        .select(
            *EVENT_ID,
            paths.decode_url_key("object_key").alias("key"),
            "_first.event_name", "_first.event_time", "_first.size", "_first.etag",
            "first_received_at", "deliveries",
        )
    )


def late_events(deduped: DataFrame, limit_seconds: float = 3600.0) -> DataFrame:
    """Events first received more than ``limit_seconds`` after they happened."""
    delay = (F.unix_micros("first_received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        deduped.withColumn("delay_seconds", delay)
        .where(F.col("delay_seconds") > limit_seconds)
        .select("request_id", "key", "sequencer", "event_time", "first_received_at", "delay_seconds")
    )


def object_state(events: DataFrame) -> DataFrame:
    """Present objects rebuilt from notifications: per decoded key the event with the
    greatest sequencer decides; created means present, removed means absent."""
    decided = (
        events.select(
            paths.decode_url_key("object_key").alias("key"),
            paths.hex_order_key("sequencer").alias("_order"),
            "event_name", "size", "etag", "event_time",
        )
        .groupBy("key")
        .agg(F.max_by(F.struct("event_name", "size", "etag", "event_time"), F.col("_order")).alias("_last"))
    )
    return decided.where(F.col("_last.event_name").startswith("ObjectCreated")).select(
        "key", "_last.size", "_last.etag", "_last.event_time"
    )


def reconcile(listing: DataFrame, state: DataFrame) -> DataFrame:
    """Keys where the listing and the event state disagree: only on one side, or differing."""
    listed = listing.select(
        "key", F.col("size").alias("listed_size"),
        F.regexp_replace("etag", '^"|"$', "").alias("listed_etag"),
    )
    rebuilt = state.select("key", F.col("size").alias("event_size"), F.col("etag").alias("event_etag"))
    joined = listed.withColumn("_l", F.lit(True)).join(rebuilt.withColumn("_e", F.lit(True)), "key", "full")
    status = (
        F.when(F.col("_e").isNull(), F.lit("only_listed"))
        .when(F.col("_l").isNull(), F.lit("only_events"))
        .when(
            ~F.col("listed_size").eqNullSafe(F.col("event_size"))
            | ~F.col("listed_etag").eqNullSafe(F.col("event_etag")),
            F.lit("differs"),
        )
    )
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "key", "listed_size", "listed_etag", "event_size", "event_etag", "status"
    )
