"""Exact vector search, hard negatives and the Merkle manifest against plain Python."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureflow.llm.hard_negatives import mine_hard_negatives
from featureflow.llm.inner_products import find_highest_products
from featureflow.llm.merkle import verify_rows

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor_id int"


def made_up_vectors(seed, n=2500, width=13):
    """Vectors of very different lengths, with copies, short ones, zeros and unusable rows."""
    draw = np.random.default_rng(seed)
    values = draw.normal(size=(n, width)) * draw.lognormal(sigma=0.8, size=(n, 1))
    values[: n // 3] = values[0]  # a third of all rows are copies
    vectors = [v.astype(np.float32).tolist() for v in values]
    vectors[400], vectors[500], vectors[600], vectors[n - 5] = [0.0] * width, [], [0.5, -0.5], None
    vectors[n - 6], vectors[n - 7], vectors[700] = [1.0] * (width - 1) + [None], [float("nan")] * width, [float("inf")] * width
    labels = [None if i % 97 == 5 else int(draw.integers(0, 4)) for i in range(n)]
    rows = [(i, v, label, "other", 7) for i, (v, label) in enumerate(zip(vectors, labels))]
    return [*rows, rows[10], rows[100], (None, vectors[1], 1, "other", 7)]


def usable(rows, scale, labelled=False):
    """Ids, integer vectors and labels of the rows that take part, by id."""
    known = {i: (v, label) for i, v, label, *_ in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    known = {i: x for i, x in known.items() if x[1] is not None or not labelled}
    width = max(len(v) for v, _ in known.values())
    vectors = np.array([np.pad(np.floor(np.array(v, float) * scale), (0, width - len(v))) for v, _ in known.values()]).astype(np.int64)
    return np.array(list(known)), vectors, np.array([label if label is not None else -1 for _, label in known.values()])


@pytest.mark.parametrize("k", [1, 10])
def test_highest_products_equal_brute_force(spark, k):
    rows = made_up_vectors(1)
    found = find_highest_products(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 100 == 0, k)
    ids, vectors, _ = usable(rows, 1024)
    expected = []
    for query in np.flatnonzero(ids % 100 == 0):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
        expected += [(ids[query], rank, ids[i], scores[i]) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_candidates_and_empty_tables(spark):
    few = spark.createDataFrame(made_up_vectors(2)[:3], SCHEMA)
    assert [(r.query_id, r["rank"], r.vec_id) for r in find_highest_products(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1), (0, 2, 2)]
    for nothing in (few.where("vec_id < 0"), few.withColumn("embedding", F.lit(None).cast("array<float>"))):
        assert find_highest_products(nothing, F.col("vec_id") == 0).collect() == []
        assert mine_hard_negatives(nothing, F.col("vec_id") == 0).collect() == []


def test_hard_negatives_equal_brute_force(spark):
    rows = made_up_vectors(3)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 50 == 0, positives=3, negatives=4)
    ids, vectors, labels = usable(rows, 256, labelled=True)
    expected = []
    for anchor in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[anchor]
        order = np.array([i for i in np.lexsort((ids, -scores)) if i != anchor])
        for positive in order[labels[order] == labels[anchor]][:3]:
            near = [i for i in order if labels[i] != labels[anchor] and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]]
            expected += [(ids[anchor], ids[positive], rank, ids[i], scores[positive], scores[i]) for rank, i in enumerate(near[:4], 1)]
    assert len(expected) > 50
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def path(levels, i):
    beside = []
    for level in levels[:-1]:
        start = i // 3 * 3
        beside.append(("".join(level[start:i]), "".join(level[i + 1 : start + 3])))
        i //= 3
    return beside


def plain_manifest(rows):
    """Rows of (doc_id, part, text, text as it arrived)."""
    parts = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3]), leaf(*r[:2], r[3]))):
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {name: tree([leaf(*r[:3]) for r in parts[name]]) for name in names}
    top = tree([trees[name][-1][0] for name in names])
    for k, name in enumerate(names):
        for i, (doc_id, part, _, arrived) in enumerate(parts[name]):
            beside = path(trees[name], i) + path(top, k)
            folded = leaf(doc_id, part, arrived)
            for left, right in beside:
                folded = digest(left, folded, right)
            yield doc_id, trees[name][0][i], trees[name][-1][0], top[-1][0], digest(*(d for b in beside for d in b)), folded, folded == top[-1][0]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, levels):
    """Also with blocks so small that several must be stacked."""
    draw = random.Random(levels)
    rows = [(i, draw.choice(["a", "a", "a", "é", "Z", "", None]), draw.choice(["line\nline", "東京\n", "", None, "x" * 10_000])) for i in range(300)]
    rows += [rows[0], rows[0], (None, "a", "no id"), (5, "a", "same id"), (1000, "alone", "one row\n")]
    rows = [(i, part, text, text.replace("\n", "") if text and (i or 0) % 2 else text) for i, part, text in rows]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, arrived string, digest string, position int").repartition(4)
    found = verify_rows(docs, ["doc_id", "source", "text"], {"text": "arrived"}, levels=levels)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, plain_manifest(rows)))
    assert verify_rows(docs.where("doc_id < 0"), ["doc_id", "text"]).collect() == []
    assert all(r.verified for r in verify_rows(docs, ["doc_id", "source", "text"]).collect())
