"""Scaler and PCA checked against a NumPy brute force on the same rows."""

import numpy as np
import pandas as pd
import pytest

from featureflow.operators import reduce
from featureflow.plans import reduction


def numpy_reference(x: np.ndarray, k: int):
    """Sample std, then eigenvectors of the scaled covariance, signs fixed, uncentred scores."""
    std = x.std(axis=0, ddof=1)
    inv = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
    z = x * inv
    cov = np.cov(z, rowvar=False)
    values, vecs = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    axes = reduce.sign_fixed(vecs[:, order])
    return std, axes, values[order], z @ axes


def frame(spark, x: np.ndarray):
    pdf = pd.DataFrame({"id": np.arange(len(x)), "v": [row.astype(np.float32).tolist() for row in x]})
    return spark.createDataFrame(pdf, "id long, v array<float>")


def structured(n: int, d: int, seed: int) -> np.ndarray:
    """Three latent factors of falling strength plus noise, with uneven column scales and offsets."""
    rng = np.random.default_rng(seed)
    latent = rng.standard_normal((n, 3)) * np.array([4.0, 2.0, 1.0])
    mixed = latent @ rng.standard_normal((3, d)) + 0.3 * rng.standard_normal((n, d))
    return (mixed * rng.uniform(0.5, 5.0, d) + rng.standard_normal(d) * 3).astype(np.float32)


def test_fit_matches_numpy(spark):
    x = structured(300, 12, 1).astype(np.float64)
    x[:, 4] = 2.5  # a constant dimension scales to 0
    df = frame(spark, x)
    x = np.stack([np.asarray(r, dtype=np.float64) for r in df.toPandas()["v"]])
    scores, model = reduce.reduce(df, "v", 4)
    std, axes, variances, expected = numpy_reference(x, 4)
    np.testing.assert_allclose(model.stddev, std, rtol=1e-6, atol=1e-9)
    np.testing.assert_allclose(model.axes, axes, atol=1e-6)
    np.testing.assert_allclose(model.variances, variances, rtol=1e-6)
    got = scores.orderBy("id").toPandas()[[f"pc{i}" for i in range(1, 5)]].to_numpy()
    np.testing.assert_allclose(got, expected, rtol=1e-5, atol=1e-5)
    shares = model.shares()
    assert shares.sum() <= 1 + 1e-9 and np.all(np.diff(shares) <= 1e-12)


def test_distributed_fit_agrees_with_dense(spark):
    x = structured(200, 10, 2)
    df = frame(spark, x)
    dense = reduce.fit(df, "v", 3)
    wide = reduce.fit(df, "v", 3, method="distributed")
    np.testing.assert_allclose(np.abs(wide.axes.T @ dense.axes), np.eye(3), atol=1e-5)
    np.testing.assert_allclose(wide.variances, dense.variances, rtol=1e-5)


@pytest.mark.parametrize("method, width", [("dense", 128), ("distributed", 128), ("distributed", 5000)])
def test_fit_gives_all_axes_when_rows_span_fewer(spark, method, width):
    df = frame(spark, structured(5, width, 6))
    model = reduce.fit(df, "v", 6, method)
    np.testing.assert_allclose(model.axes.T @ model.axes, np.eye(6), atol=1e-8)
    np.testing.assert_allclose(model.variances[4:], 0, atol=1e-6)
    assert model.variances[3] > 0 and np.isclose(model.variances.sum(), width)


def test_wide_rows_are_not_shuffled(spark):
    rows = frame(spark, structured(40, 5000, 8)).repartition(3)
    assert reduction.reduce_wide(rows, "v").rdd.getNumPartitions() == 3


def test_fit_of_constant_rows(spark):
    df = frame(spark, np.ones((4, 5)))
    for method in ("dense", "distributed"):
        model = reduce.fit(df, "v", 2, method)
        assert not model.variances.any()
        np.testing.assert_allclose(model.axes.T @ model.axes, np.eye(2), atol=1e-12)


def test_projection_leaves_the_session_settings_alone(spark):
    before = {r["key"]: r["value"] for r in spark.sql("SET").collect()}
    reduce.reduce(frame(spark, structured(9, 5000, 7)), "v", 2, "distributed")[0].count()
    assert {r["key"]: r["value"] for r in spark.sql("SET").collect()} == before


def test_randomized_fit_captures_the_leading_axes(spark):
    x = structured(400, 20, 3)
    df = frame(spark, x)
    exact = reduce.fit(df, "v", 3)
    approx = reduction.randomized_fit(df, "v", 3, oversample=10, power_iterations=4, seed=1)
    np.testing.assert_allclose(approx.variances, exact.variances, rtol=1e-3)
    assert np.all(np.abs(np.sum(approx.axes * exact.axes, axis=0)) > 0.99)


def test_validate_vectors_rejects_with_reasons(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 0.0]),
            (6, [1.0, None]), (7, [3.0, 4.0])]
    df = spark.createDataFrame(rows, "id int, v array<double>")
    good, bad = reduce.split_tagged(reduce.tag_vectors(df, "v", 2))
    assert sorted(r.id for r in good.collect()) == [1, 7]
    reasons = {r.id: r.reason for r in bad.collect()}
    assert reasons == {2: "null_features", 3: "bad_length", 4: "non_finite", 5: "non_finite", 6: "non_finite"}


def test_fit_needs_two_rows_and_k_within_width(spark):
    with pytest.raises(reduce.ReductionError):
        reduce.fit(frame(spark, structured(1, 4, 0)), "v", 2)
    with pytest.raises(reduce.ReductionError):
        reduce.fit(frame(spark, structured(10, 3, 0)), "v", 4)


def test_scaling_divides_without_centring(spark):
    df = frame(spark, structured(50, 5, 4))
    got = np.stack(reduce.scale(df, reduce.fit_scaler(df, "v"), "v").orderBy("id").toPandas()["scaled"])
    xs = np.stack(df.orderBy("id").toPandas()["v"]).astype(np.float64)
    np.testing.assert_allclose(got, xs / xs.std(axis=0, ddof=1), rtol=1e-9)


def test_scaling_a_single_row_gives_zeros(spark):
    df = frame(spark, structured(1, 5, 4))
    scaler = reduce.fit_scaler(df, "v")
    assert scaler.std.toArray().tolist() == [0.0] * 5
    assert reduce.scale(df, scaler, "v").first()["scaled"] == [0.0] * 5
    with pytest.raises(reduce.ReductionError):
        reduce.fit_scaler(df.limit(0), "v")


def test_reduce_embeddings_matches_numpy(spark, sf0001):
    got = reduction.reduce_embeddings(spark, sf0001).orderBy("vec_id").toPandas()
    table = pd.read_parquet(f"{sf0001}/embeddings.parquet").sort_values("vec_id")
    keep = table["embedding"].map(lambda v: v is not None and len(v) == 64 and np.all(np.isfinite(v)))
    table = table[keep]
    x = np.stack(table["embedding"].to_numpy()).astype(np.float64)
    _, _, _, expected = numpy_reference(x, 6)
    assert got["vec_id"].tolist() == table["vec_id"].tolist()
    np.testing.assert_allclose(got[[f"pc{i}" for i in range(1, 7)]].to_numpy(), expected, rtol=1e-4, atol=1e-4)
