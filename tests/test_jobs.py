"""Results of the corpus jobs, worked out anew with pandas and NumPy."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from featureflow.plans import corpus, files, reduction
from featureflow.plans.common import CORPUS_ROOT, model_row
from featureflow.sources.tables import read_table
from tests.helpers import current_images


def reduced(vectors: np.ndarray, fit_on: np.ndarray | None = None, k: int = 6) -> np.ndarray:
    """Scores of ``vectors`` on the leading axes of the scaled ``fit_on`` (default: themselves)."""
    fit_on = vectors if fit_on is None else fit_on
    spread = fit_on.std(axis=0, ddof=1)
    inverse = np.divide(1, spread, out=np.zeros_like(spread), where=spread > 0)
    axes = np.linalg.eigh(np.cov(fit_on * inverse, rowvar=False))[1][:, ::-1][:, :k]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(k)])
    return vectors * inverse @ axes


def scores(table: pd.DataFrame) -> np.ndarray:
    return table[[f"pc{i}" for i in range(1, 7)]].to_numpy()


def write_jpeg(spark, path: str, red: int, green: int, blue: int) -> None:
    """A made-up 12 x 8 JPEG of one colour, encoded by the Java runtime."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    jvm = spark._jvm
    image = jvm.java.awt.image.BufferedImage(12, 8, jvm.java.awt.image.BufferedImage.TYPE_3BYTE_BGR)
    for x in range(12):
        for y in range(8):
            image.setRGB(x, y, red << 16 | green << 8 | blue)
    assert jvm.javax.imageio.ImageIO.write(image, "jpg", jvm.java.io.File(path))


def test_publishing_a_sample(spark, scratch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    bucket = os.path.join(scratch, "bucket")
    table = current_images(data_dir).set_index("path")
    listed = {r.key for r in read_table(spark, data_dir, "store_objects").select("key").collect()}
    for again in (False, True):
        got = files.two_stage_sample_publish_job(spark, data_dir, seed=5, bucket=bucket).toPandas()
        assert len(got) == 12 and got["label"].value_counts().tolist() == [3] * 4
        for r in got.itertuples():
            source = table.loc[r.path]
            assert source["in_class_folder"] and source["split"] == "Training" and r.label == source["label"]
            assert r.key == f"Images/{r.label.replace(' ', '_')}/{source['name']}"
            assert r.action == ("skipped" if again or r.key in listed else "uploaded")
            if r.key not in listed:
                with open(os.path.join(bucket, r.key), "rb") as f:
                    assert f.read() == source["content"]


def test_exporting_a_uniform_sample(spark, sf001, scratch):
    got = files.uniform_sample_export_job(spark, sf001, n=40, staging=scratch).toPandas()
    table = current_images(sf001).set_index("path")
    assert len(got) == 40 and got["path"].is_unique
    for r in got.itertuples():
        source = table.loc[r.path]
        assert r.path.startswith(f"{CORPUS_ROOT}/Training/") and ".jpg" in source["name"]
        assert r.dest == f"{source['label']}/{source['name']}" and r.length == source["length"]
        with open(os.path.join(scratch, r.dest), "rb") as f:
            assert f.read() == source["content"]


def test_row_ids_are_unique_and_stay(spark, sf001):
    numbered = corpus.add_row_id(spark, sf001)
    first = {r.path: r.row_id for r in numbered.collect()}
    assert set(first) == set(current_images(sf001)["path"])
    assert len(set(first.values())) == len(first) and None not in first.values()
    assert {r.path: r.row_id for r in numbered.repartition(3, F.rand(1)).collect()} == first


def usable_rows(spark, data_dir) -> dict:
    """The active model's latest usable feature row of each path."""
    table = pd.read_parquet(f"{data_dir}/feature_rows.parquet")
    table = table[table["model_id"] == model_row(spark, data_dir)["model_id"]]
    usable = [v is not None and len(v) == 128 and bool(np.isfinite(np.array(v, float)).all()) for v in table["features"]]
    return table[usable].sort_values("computed_at").groupby("path").tail(1).set_index("path")["features"].to_dict()


def test_attached_vectors_belong_to_their_files(spark, sf001):
    vectors, current = usable_rows(spark, sf001), current_images(sf001).set_index("path")
    got = {r.path: r for r in corpus.attach_by_key(spark, sf001).collect()}
    assert set(got) == vectors.keys() & set(current.index)
    for path, r in got.items():
        assert (r.label, r.length) == (current.loc[path, "label"], current.loc[path, "length"])
        np.testing.assert_array_equal(np.array(r.features, np.float32), vectors[path])


def test_test_rows_are_scored_with_the_fit_on_training_rows(spark, sf001):
    vectors = usable_rows(spark, sf001)
    names = sorted(vectors)
    table = np.array([vectors[p] for p in names], float)
    split = np.array([p.removeprefix(f"{CORPUS_ROOT}/").split("/")[0] for p in names])
    got = reduction.pca_fit_train_project_test(spark, sf001).toPandas().sort_values("path")
    assert got["path"].tolist() == names and got["split"].tolist() == split.tolist()
    np.testing.assert_allclose(scores(got), reduced(table, table[split == "Training"]), rtol=1e-4, atol=1e-4)
