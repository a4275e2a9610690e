"""Class prediction, model comparison, misfiled images, axis counts and similar images against NumPy."""

import unicodedata

import numpy as np
import pandas as pd
import pytest

from featureflow.operators import classes
from featureflow.operators.neighbours import nearest_neighbours
from featureflow.plans import classes as jobs
from featureflow.plans import similarity
from featureflow.plans.common import CORPUS_ROOT
from tests.helpers import current_images
from tests.test_jobs import usable_rows

SCHEMA = "path string, label string, features array<float>"


def labelled(spark, data_dir):
    """Splits, classes and vectors of the active model's usable rows that lie in class folders."""
    found = {p: v for p, v in usable_rows(spark, data_dir).items() if p.startswith(CORPUS_ROOT) and p.count("/") == CORPUS_ROOT.count("/") + 3}
    paths = sorted(found)
    parts = [p.removeprefix(CORPUS_ROOT + "/").split("/") for p in paths]
    names = np.array([unicodedata.normalize("NFC", p[1]) for p in parts], object)
    return np.array(paths), np.array([p[0] for p in parts]), names, np.stack([found[p] for p in paths]).astype(float)


def means_of(names, vectors):
    labels = sorted(set(names))
    return np.array(labels, object), np.stack([vectors[names == label].mean(axis=0) for label in labels])


def nearest(vectors, means):
    return np.stack([np.linalg.norm(means - v, axis=1).argmin() for v in vectors])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_predictions_are_as_good_as_the_nearest_mean(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    paths, split, names, vectors = labelled(spark, data_dir)
    test = split == "Test"
    labels, means = means_of(names[~test], vectors[~test])
    least = (labels[nearest(vectors[test], means)] == names[test]).sum() - 0.02 * test.sum()
    got = jobs.class_prediction_job(spark, data_dir).toPandas()
    assert dict(zip(got["path"], got["label"])) == dict(zip(paths[test], names[test]))
    assert set(got["predicted"]) <= set(labels)
    assert (got["label"] == got["predicted"]).sum() >= least


def made_up_classes(seed, n=600, width=6):
    """Long, parallel clouds: their means lie closer together than their rows."""
    draw = np.random.default_rng(seed)
    label = draw.integers(0, 3, n)
    vectors = draw.normal(size=(n, width)) * [20, *[1] * (width - 1)] + np.eye(width)[1 + label] * 4
    return [(f"p{i}", "abc"[c], v.astype(np.float32).tolist()) for i, (c, v) in enumerate(zip(label, vectors))]


def test_discriminants_beat_the_nearest_mean_and_ignore_row_order(spark):
    rows = made_up_classes(1)
    training, test = spark.createDataFrame(rows[:400], SCHEMA), spark.createDataFrame(rows[400:], SCHEMA)
    learned = classes.fit_classes(training)
    predict = lambda c: [r[0] for r in test.select(c.predict("features")).collect()]
    truth = [r[1] for r in rows[400:]]
    labels, means = means_of(np.array([r[1] for r in rows[:400]], object), np.array([r[2] for r in rows[:400]]))
    plain = predict(classes.nearest_mean(list(labels), means))
    assert plain == list(labels[nearest(np.array([r[2] for r in rows[400:]]), means)])
    assert np.mean(np.array(predict(learned)) == truth) > max(0.95, np.mean(np.array(plain) == truth) + 0.02)
    again = classes.fit_classes(spark.createDataFrame(rows[:400][::-1], SCHEMA).repartition(7))
    assert predict(again) == predict(learned)


def test_learning_from_few_rows(spark):
    rows = spark.createDataFrame(made_up_classes(2)[:1], SCHEMA)
    assert rows.select(classes.fit_classes(rows).predict("features")).first()[0] == rows.first().label
    with pytest.raises(classes.NoTrainingRowsError):
        classes.fit_classes(rows.limit(0))


def test_misfiled_images_equal_brute_force(spark, sf001):
    paths, _, names, vectors = labelled(spark, sf001)
    present = set(current_images(sf001)["path"])
    keep = np.array([p in present for p in paths])
    paths, names, vectors = paths[keep], names[keep], vectors[keep]
    labels, means = means_of(names, vectors)
    expected = {}
    for i, (path, name, x) in enumerate(zip(paths, names, vectors)):
        others = (names == name) & (np.arange(len(names)) != i)
        away = np.where(labels == name, np.inf, np.linalg.norm(means - x, axis=1))
        if others.any() and away.min() < (own := np.linalg.norm(vectors[others].mean(axis=0) - x)):
            expected[path] = (name, labels[away.argmin()], own, away.min())
    got = {r.path: tuple(r)[1:] for r in jobs.misfiled_images_job(spark, sf001).collect()}
    assert expected and got.keys() == expected.keys()
    for path, row in expected.items():
        assert got[path][:2] == row[:2] and got[path][2:] == pytest.approx(row[2:], rel=1e-6)


def test_axis_counts_equal_numpy(spark, sf001):
    _, split, names, vectors = labelled(spark, sf001)
    train = split == "Training"
    spread = vectors[train].std(axis=0, ddof=1)
    scaled = vectors * np.divide(1, spread, out=np.zeros_like(spread), where=spread > 0)
    values, axes = np.linalg.eigh(np.cov(scaled[train], rowvar=False))
    values, scores = values[::-1], scaled @ axes[:, ::-1]
    kept = int((values > 1e-9 * values[0]).sum())
    got = jobs.axis_count_job(spark, sf001).orderBy("n_axes").toPandas()
    assert got["n_axes"].tolist() == list(range(1, kept + 1))
    np.testing.assert_allclose(got["variance_share"], np.cumsum(values)[:kept] / values.sum(), rtol=1e-6)
    for n in (1, 6, 40, kept):
        labels, means = means_of(names[train], scores[train, :n])
        right = (labels[nearest(scores[~train, :n], means)] == names[~train]).mean()
        assert abs(got["accuracy"][n - 1] - right) <= 1 / (~train).sum() + 1e-9


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_similar_images_are_nearly_the_nearest(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    found = usable_rows(spark, data_dir)
    training = {p: v.astype(float) for p, v in found.items() if p.startswith(f"{CORPUS_ROOT}/Training/")}
    matrix, good = np.stack(list(training.values())), []
    got = similarity.similar_images(spark, data_dir).toPandas()
    for path, rows in got.sort_values(["path", "rank"]).groupby("path"):
        true = np.sort(np.linalg.norm(matrix - found[path], axis=1))
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5] and rows["match_path"].is_unique
        np.testing.assert_allclose(rows["distance"], [np.linalg.norm(training[m] - found[path]) for m in rows["match_path"]], rtol=1e-6, atol=1e-6)
        good += (rows["distance"].to_numpy() <= 1.05 * true[:5] + 1e-9).tolist()
    assert set(got["path"]) == {p for p in found if p.startswith(f"{CORPUS_ROOT}/Test/")}
    assert np.mean(good) >= 0.95


def test_neighbour_search_with_a_cell_of_copies(spark):
    """A third of the rows are copies; recall is measured on ten thousand rows in a hundred cells."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(60, 16)) * 4
    rows = (centres[draw.integers(0, 60, 10_000)] + draw.normal(size=(10_000, 16))).astype(np.float32)
    rows[:3300] = rows[0]
    frame = lambda part, name: spark.createDataFrame([(f"{name}{i}", v.tolist()) for i, v in enumerate(part)], "id string, features array<float>")
    queries = np.vstack([rows[3300:3450] + 0.1, rows[:1]]).astype(np.float32)
    got = nearest_neighbours(frame(queries, "q"), frame(rows, "r"), 5).toPandas().sort_values(["id", "rank"])
    true = np.stack([np.sort(np.linalg.norm(rows - q, axis=1))[:5] for q in queries.astype(float)])
    place = got["id"].str[1:].astype(int).to_numpy()
    assert len(got) == 5 * len(queries)
    assert np.mean(got["distance"].to_numpy() <= 1.05 * true[place, got["rank"] - 1] + 1e-6) >= 0.95
    copies = nearest_neighbours(frame(queries[:2], "q"), frame(rows[:50], "r"), 5)
    assert copies.count() == 10
    few = nearest_neighbours(frame(queries[:2], "q"), frame(rows[:3], "r"), 5)
    assert few.count() == 6 and nearest_neighbours(frame(queries[:2], "q"), frame(rows[:0], "r"), 5).count() == 0
