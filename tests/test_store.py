"""Bucket listing and change-notification operators on made-up events, with redeliveries."""

import datetime as dt

from featureflow.operators import store

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)
EVENT_SCHEMA = ("request_id string, object_key string, sequencer string, event_name string, event_time timestamp, "
                "received_at timestamp, size bigint, etag string, bucket string")


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_dedupe_collapses_redeliveries(spark):
    rows = [
        ("r1", "Images/Apple+Red/a.jpg", "0A", "ObjectCreated:Put", ts(0), ts(5), 10, "e1", "b"),
        ("r1", "Images/Apple+Red/a.jpg", "0A", "ObjectCreated:Put", ts(0), ts(2), 10, "e1", "b"),
        ("r1", "Images/Apple+Red/a.jpg", "0A", "ObjectCreated:Put", ts(0), ts(9), 10, "e1", "b"),
        ("r2", "Images/Kiwi/b.jpg", "0B", "ObjectRemoved:Delete", ts(1), ts(7200), None, None, "b"),
    ]
    got = {r.request_id: r for r in store.dedupe_events(events(spark, rows)).collect()}
    assert got["r1"].deliveries == 3 and got["r1"].first_received_at == ts(2)
    assert got["r1"].key == "Images/Apple Red/a.jpg"
    assert got["r2"].deliveries == 1 and got["r2"].size is None
    late = store.late_events(store.dedupe_events(events(spark, rows)), 3600).collect()
    assert [r.request_id for r in late] == ["r2"] and abs(late[0].delay_seconds - 7199) < 1e-6


def test_object_state_follows_greatest_sequencer(spark):
    rows = [
        # created, then removed: the removal has the greater sequencer though it arrives first
        ("r1", "k/a", "00FF", "ObjectCreated:Put", ts(0), ts(1), 5, "ea", "b"),
        ("r2", "k/a", "0100", "ObjectRemoved:Delete", ts(1), ts(0), None, None, "b"),
        # overwritten: the later put wins, whatever the delivery order
        ("r3", "k/b", "01", "ObjectCreated:Put", ts(0), ts(9), 1, "old", "b"),
        ("r4", "k/b", "02", "ObjectCreated:Put", ts(2), ts(3), 2, "new", "b"),
        ("r4", "k/b", "02", "ObjectCreated:Put", ts(2), ts(4), 2, "new", "b"),
        ("r5", "k/c%20d", "01", "ObjectCreated:Copy", ts(0), ts(1), 3, "ec", "b"),
    ]
    got = {r.key: (r.size, r.etag) for r in store.object_state(events(spark, rows)).collect()}
    assert got == {"k/b": (2, "new"), "k/c d": (3, "ec")}


def test_reconcile_reports_every_disagreement(spark):
    listing = spark.createDataFrame(
        [("same", 1, '"e1"'), ("size", 2, '"e2"'), ("only_list", 3, '"e3"'), ("tag", 4, '"x"')],
        "key string, size bigint, etag string",
    )
    state = spark.createDataFrame(
        [("same", 1, "e1"), ("size", 9, "e2"), ("only_ev", 5, "e5"), ("tag", 4, "y")],
        "key string, size bigint, etag string",
    )
    got = {r.key: r.status for r in store.reconcile(listing, state).collect()}
    assert got == {"size": "differs", "only_list": "only_listed", "only_ev": "only_events", "tag": "differs"}


def test_missing_sync_and_verify(spark):
    sources = spark.createDataFrame([("a", 3), ("b", 4), ("c", 5)], "key string, length bigint")
    listing = spark.createDataFrame([("a", 3), ("b", 7), ("a", 3)], "key string, size bigint")
    assert [r.key for r in store.missing_keys(sources, listing).collect()] == ["c"]
    plan = {r.key: r.action for r in store.sync_plan(sources, listing).collect()}
    assert plan == {"a": "skipped", "b": "skipped", "c": "uploaded"}
    status = {r.key: r.status for r in store.verify_published(sources, listing.dropDuplicates()).collect()}
    assert status == {"a": "match", "b": "size_mismatch", "c": "missing"}


def test_key_conflicts_fold_case_and_unicode(spark):
    sources = spark.createDataFrame([("Images/Café/a.jpg",), ("Images/kiwi/b.jpg",), ("Images/pear/c.jpg",)],
                                    "key string")
    listing = spark.createDataFrame([("Images/Café/a.jpg",), ("Images/Kiwi/b.jpg",)], "key string")
    got = {r.key: r.clash_with for r in store.key_conflicts(sources, listing).collect()}
    assert got == {"Images/Café/a.jpg": ["Images/Café/a.jpg"], "Images/kiwi/b.jpg": ["Images/Kiwi/b.jpg"]}


def test_store_usage(spark):
    listing = spark.createDataFrame(
        [("Images/a", 1, "STANDARD", ts(0)), ("Images/b", 2, "STANDARD", ts(5)), ("loose", 4, "GLACIER", ts(1))],
        "key string, size bigint, storage_class string, last_modified timestamp",
    )
    got = sorted(tuple(r) for r in store.store_usage(listing).collect())
    assert got == [("Images", "STANDARD", 2, 3, ts(5)), ("loose", "GLACIER", 1, 4, ts(1))]
