"""Publication-bucket reports: decoded notification keys, deduplicated and late events,
usage per prefix, and reconciliation of the listing against the notification state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureflow.operators import holdings, store
from featureflow.sources.tables import read_table


def decode_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct URL-encoded notification key with its real key."""
    return store.decode_event_keys(read_table(spark, data_dir, "store_events"))


def dedupe_store_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per real bucket event, with its earliest arrival and number of deliveries."""
    return store.dedupe_events(read_table(spark, data_dir, "store_events"))


def late_store_events(spark: SparkSession, data_dir: str, limit_seconds: float = 3600.0) -> DataFrame:
    """Events first delivered more than ``limit_seconds`` after they happened."""
    return store.late_events(store.dedupe_events(read_table(spark, data_dir, "store_events")), limit_seconds)


def store_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects, bytes and latest upload per top-level prefix and storage class."""
    return store.store_usage(read_table(spark, data_dir, "store_objects"))


def object_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket's present objects rebuilt from all its notifications at once."""
    return store.object_state(read_table(spark, data_dir, "store_events"))


def reconcile_store_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the bucket listing and the notification state disagree."""
    listing = read_table(spark, data_dir, "store_objects")
    return store.reconcile(listing, object_state(spark, data_dir))


def store_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-hours, objects and bytes that each class held in the bucket on every day."""
    return holdings.daily_usage(read_table(spark, data_dir, "store_events"))


def outdated_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many published images were replaced, removed or added since each result file was written."""
    return holdings.outdated_results(read_table(spark, data_dir, "store_objects"), read_table(spark, data_dir, "store_events"))


# DuckDB SQL stating what the bucket reports above return, over the tables as views.
# A notification key is decoded by reading '+' as a space, then %XX escapes as UTF-8.
STORE_USAGE_SQL = """
SELECT split_part(key, '/', 1) AS prefix, storage_class, count(*)::BIGINT AS objects,
       sum(size)::BIGINT AS bytes, max(last_modified) AS last_upload
FROM store_objects GROUP BY 1, 2"""

DECODE_EVENT_KEYS_SQL = """
SELECT object_key, url_decode(replace(object_key, '+', ' ')) AS key
FROM (SELECT DISTINCT object_key FROM store_events)"""

_DEDUPED_EVENTS_SQL = """
SELECT request_id, object_key, sequencer,
       url_decode(replace(object_key, '+', ' ')) AS key,
       arg_min(event_name, received_at) AS event_name,
       arg_min(event_time, received_at) AS event_time,
       arg_min(size, received_at) AS size,
       arg_min(etag, received_at) AS etag,
       min(received_at) AS first_received_at,
       count(*)::INT AS deliveries
FROM store_events GROUP BY request_id, object_key, sequencer"""

DEDUPE_STORE_EVENTS_SQL = _DEDUPED_EVENTS_SQL

LATE_STORE_EVENTS_SQL = f"""
SELECT request_id, key, sequencer, event_time, first_received_at,
       (epoch_us(first_received_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM ({_DEDUPED_EVENTS_SQL})
WHERE epoch_us(first_received_at) - epoch_us(event_time) > 3600000000::BIGINT"""
