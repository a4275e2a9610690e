"""Corpus operators on made-up listings: duplicate bytes, including one very common copy."""

import datetime as dt
import hashlib

from featureflow.operators import corpus

ROOT = "s3a://bucket/set"
T0 = dt.datetime(2026, 1, 1)


def listing(spark, rows):
    return spark.createDataFrame(
        [(p, T0 + dt.timedelta(days=d), len(c), c) for p, d, c in rows],
        "path string, modificationTime timestamp, length bigint, content binary",
    )


def test_duplicate_content(spark):
    hot = b"placeholder"
    rows = [(f"{ROOT}/Training/C{i % 7}/h{i}.jpg", 0, hot) for i in range(400)]   # one copy spread widely
    rows += [
        (f"{ROOT}/Training/A/a.jpg", 0, b"apple"),
        (f"{ROOT}/Test/A/a2.jpg", 0, b"apple"),          # leaks from Training into Test
        (f"{ROOT}/Training/B/b.jpg", 0, b"old"),
        (f"{ROOT}/Training/B/b.jpg", 1, b"unique"),      # its current version is unique
        (f"{ROOT}/Training/D/d.jpg", 0, b"old"),
        (f"{ROOT}/Training/D/.hidden.jpg", 0, b"apple"),  # hidden files are not corpus files
        (f"{ROOT}/Training/D/deep/x.jpg", 0, b"apple"),   # nor files below a class folder
        (f"{ROOT}/Training/E/empty.jpg", 0, b""),
        (f"{ROOT}/Training/E/empty2.jpg", 0, b""),
    ]
    got = {r.path: r for r in corpus.duplicate_content(listing(spark, rows), ROOT).collect()}
    assert len(got) == 402
    apple = got[f"{ROOT}/Test/A/a2.jpg"]
    assert (apple.copies, apple.n_labels, apple.n_splits) == (2, 1, 2)
    assert apple.digest == hashlib.sha256(b"apple").hexdigest()
    h = got[f"{ROOT}/Training/C3/h3.jpg"]
    assert (h.copies, h.n_labels, h.n_splits, h.split, h.label) == (400, 7, 1, "Training", "C3")
    assert f"{ROOT}/Training/B/b.jpg" not in got and f"{ROOT}/Training/D/d.jpg" not in got
