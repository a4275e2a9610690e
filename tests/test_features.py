"""Feature-row operators on made-up rows: repeats, bad vectors, unknown models, missing files."""

import datetime as dt

from featureflow.operators import features
from featureflow.sources.tables import current_files

T0 = dt.datetime(2026, 1, 1)
ROW_SCHEMA = ("path string, label string, features array<float>, model_id int, source_mtime timestamp, "
              "computed_at timestamp")


def ts(days):
    return T0 + dt.timedelta(days=days)


def rows(spark):
    return spark.createDataFrame([
        ("p1", "A", [1.0, 2.0], 1, ts(0), ts(1)),
        ("p1", "A", [1.0, 2.0], 1, ts(0), ts(1)),       # exact repeat
        ("p1", "A", [3.0, 4.0], 1, ts(2), ts(3)),       # newer row for the same path
        ("p2", "B", [1.0], 1, ts(0), ts(1)),            # wrong length
        ("p3", None, [1.0, 1.0], 1, ts(0), ts(1)),      # no label
        ("p4", "C", [float("nan"), 1.0], 1, ts(0), ts(1)),
        ("p5", "C", [5.0, 6.0], 9, ts(0), ts(1)),       # unregistered model
        ("gone", "C", [5.0, 6.0], 1, ts(0), ts(1)),     # file no longer in the corpus
    ], ROW_SCHEMA)


def models(spark):
    return spark.createDataFrame([(1, "net", "active"), (2, "unused", "retired")],
                                 "model_id int, name string, status string")


def corpus(spark):
    return spark.createDataFrame([(p,) for p in ["p1", "p2", "p3", "p4", "p5"]], "path string")


def test_validate_rows(spark):
    got = {(r.path, r.computed_at): r.reason for r in features.validate_rows(rows(spark), models(spark), 2).collect()}
    assert len(got) == 7
    assert got[("p1", ts(1))] is None and got[("p1", ts(3))] is None
    assert got[("p2", ts(1))] == "bad_length" and got[("p3", ts(1))] == "null_label"
    assert got[("p4", ts(1))] == "non_finite" and got[("p5", ts(1))] == "unknown_model"


def test_current_features(spark):
    got = features.current_features(rows(spark), models(spark), corpus(spark), 2).collect()
    assert [(r.path, r.model_id, r.computed_at, r.features) for r in got] == [("p1", 1, ts(3), [3.0, 4.0])]


def test_features_by_model_includes_models_without_rows(spark):
    got = {r.model_id: r for r in features.features_by_model(rows(spark), models(spark), 2).collect()}
    assert (got[1].n_rows, got[1].n_paths, got[1].valid_rows) == (6, 5, 3)
    assert (got[2].n_rows, got[2].valid_rows, got[2].last_computed_at) == (0, 0, None)
    assert got[9].name is None and got[9].n_rows == 1


def test_orphans_and_stale(spark):
    orphans = [(r.path, r.n_rows) for r in features.orphan_features(rows(spark), corpus(spark)).collect()]
    assert orphans == [("gone", 1)]
    listing = spark.createDataFrame(
        [("p1", ts(0), 1, b""), ("p1", ts(5), 1, b""), ("p4", ts(0), 1, b"")],
        "path string, modificationTime timestamp, length long, content binary",
    )
    active = features.model_rows(rows(spark), 1, 2)
    stale = [(r.path, r.current_mtime) for r in features.stale_features(active, current_files(listing)).collect()]
    assert stale == [("p1", ts(5))]


def test_model_rows_keeps_latest_usable(spark):
    got = [(r.path, r.computed_at) for r in features.model_rows(rows(spark), 1, 2).orderBy("path").collect()]
    assert got == [("gone", ts(1)), ("p1", ts(3)), ("p3", ts(1))]


def test_class_centroids_against_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    made = [(f"hot{i}", "Hot", rng.normal(size=3).astype(np.float32).tolist(), 1, ts(0), ts(1)) for i in range(300)]
    made += [(f"cold{i}", "Cold", rng.normal(size=3).astype(np.float32).tolist(), m, ts(0), ts(1))
             for i in range(4) for m in (1, 2)]
    made += [("solo", "Solo", [1.0, -2.0, 0.5], 1, ts(0), ts(1))]   # one file: no deviation
    made += [("hot0", "Hot", [9e9, 9e9, 9e9], 1, ts(0), ts(0))]      # older row of a path, replaced
    made += [("bad", "Hot", [1.0, float("inf"), 2.0], 1, ts(0), ts(1)), ("nolabel", None, [1.0, 1.0, 1.0], 1, ts(0), ts(1))]
    table = spark.createDataFrame(made, ROW_SCHEMA)
    paths = spark.createDataFrame([(r[0],) for r in made], "path string")
    current = features.current_features(table, models(spark), paths, 3)
    got = {(r.model_id, r.label, r.dim): r for r in features.class_centroids(current).collect()}

    kept = {}
    for path, label, vec, model, _, at in made:
        ok = label is not None and np.all(np.isfinite(vec)) and model in (1, 2)
        if ok and ((path, model) not in kept or at > kept[(path, model)][2]):
            kept[(path, model)] = (label, np.asarray(vec, dtype=np.float64), at)
    groups = {}
    for (path, model), (label, vec, _) in kept.items():
        groups.setdefault((model, label), []).append(vec)
    assert len(got) == 3 * len(groups) == 12
    for (model, label), vecs in groups.items():
        m = np.vstack(vecs)
        for d in range(3):
            r = got[(model, label, d)]
            assert r.files == len(vecs)
            assert np.isclose(r.mean, m[:, d].mean(), rtol=1e-9, atol=1e-12)
            if len(vecs) == 1:
                assert r.stddev is None
            else:
                assert np.isclose(r.stddev, m[:, d].std(ddof=1), rtol=1e-9)
    assert got[(1, "Hot", 0)].files == 300
