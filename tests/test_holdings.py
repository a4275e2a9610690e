"""Reports about bucket holdings against a plain replay of the notifications."""

import datetime as dt
from collections import defaultdict
from urllib.parse import unquote

import pandas as pd
import pytest

from featureflow.operators import holdings
from featureflow.plans import store

DAY = pd.Timedelta(days=1)
SCHEMA = """request_id string, sequencer string, event_time timestamp, received_at timestamp, event_name string,
    bucket string, object_key string, size long, etag string"""


def replayed(events):
    """(key, size, began, ended or None) of every version, by walking through each key's events."""
    events = events.sort_values("received_at").drop_duplicates(["request_id", "object_key", "sequencer"])
    by_key = defaultdict(list)
    for e in events.itertuples():
        by_key[unquote(e.object_key.replace("+", " "))].append((int(e.sequencer, 16), e.event_time, e.event_name, 0 if pd.isna(e.size) else int(e.size)))
    for key, changes in by_key.items():
        changes.sort(key=lambda c: c[:2])
        for (_, began, name, size), following in zip(changes, [*changes[1:], None]):
            ended = following and following[1]
            if name.startswith("ObjectCreated") and (ended is None or ended > began):
                yield key, size, began, ended


def daily(events):
    found = defaultdict(lambda: [0.0, 0, 0])
    end = events["event_time"].max().floor("D") + DAY
    for key, size, began, ended in replayed(events):
        if key.startswith("Images/"):
            ended = end if ended is None else ended
            day = began.floor("D")
            while day < ended:
                row = found[day.date(), key.split("/")[1]]
                row[0] += size * ((min(ended, day + DAY) - max(began, day)) / pd.Timedelta(hours=1))
                if ended >= day + DAY:
                    row[1] += 1
                    row[2] += size
                day += DAY
    return found


def check_daily(usage, events):
    got = {(r.day, r.label): (r.byte_hours, r.objects, r.bytes) for r in usage.collect()}
    expected = daily(events)
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_daily_usage_equals_a_replay(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = pd.read_parquet(f"{data_dir}/store_events.parquet")
    usage = store.store_daily_usage(spark, data_dir)
    assert usage.count() > 100
    check_daily(usage, events)


def made_up_events():
    at = lambda day, hour, minute=0: dt.datetime(2026, 3, day, hour, minute)
    put, gone = "ObjectCreated:Put", "ObjectRemoved:Delete"
    rows = [
        ("a", "01", at(1, 6), put, "Images/Kiwi/1.jpg", 100), ("b", "02", at(9, 12), gone, "Images/Kiwi/1.jpg", None),  # a week without changes
        ("c", "0F", at(2, 0), put, "Images/Kiwi/2.jpg", 7), ("d", "10", at(3, 0), gone, "Images/Kiwi/2.jpg", None),  # held to midnight exactly
        ("e", "05", at(5, 8), put, "Images/Caf%C3%A9+1/x.jpg", 0), ("f", "06", at(5, 8), put, "Images/Caf%C3%A9+1/x.jpg", 5),  # replaced at once
        ("g", "07", at(6, 8), put, "Images/Caf%C3%A9+1/x.jpg", None),  # empty, but there
        ("h", "01", at(4, 1), put, "logs/other.txt", 50), ("i", "01", at(12, 3), gone, "Images/never/there.jpg", None),
    ]
    events = [(r, s, t, t + dt.timedelta(hours=30 - i), n, "b", k, size, None) for i, (r, s, t, n, k, size) in enumerate(rows)]
    return events + [events[0], (*events[1][:3], at(20, 0), *events[1][4:])]  # delivered again, one of them later


def test_daily_usage_of_odd_histories(spark):
    events = spark.createDataFrame(made_up_events(), SCHEMA)
    check_daily(holdings.daily_usage(events), events.toPandas())
    assert holdings.daily_usage(events.limit(0)).collect() == []


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_outdated_results_equal_a_replay(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    listing = pd.read_parquet(f"{data_dir}/store_objects.parquet")
    versions = [
        (began, ended) for key, size, began, ended in replayed(pd.read_parquet(f"{data_dir}/store_events.parquet"))
        if size > 0 and key.startswith("Images/") and key.count("/") == 2 and key.split("/")[2][:1] not in ("", "_", ".")
    ]
    expected = {}
    for r in listing[listing["key"].str.startswith("data-output/results/")].itertuples():
        there = [v for v in versions if v[0] <= r.last_modified and not (v[1] is not None and v[1] <= r.last_modified)]
        added = sum(ended is None and began > r.last_modified for began, ended in versions)
        expected[r.key] = (len(there), sum(ended is not None for _, ended in there), added)
    got = {r.key: (r.images, r.outdated, r.added) for r in store.outdated_results_job(spark, data_dir).collect()}
    assert expected and got == expected
