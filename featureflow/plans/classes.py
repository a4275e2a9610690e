"""Class jobs: predict classes from stored features, compare models, and find misfiled images."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from featureflow.operators import classes, inference, reduce
from featureflow.functions import paths
from featureflow.plans.common import CORPUS_ROOT
from featureflow.plans.reduction import usable_feature_rows
from featureflow.session import materialise
from featureflow.sources.tables import current_files, read_table


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path, split, label and features of the active model's usable rows in class folders, materialised."""
    rows = classes.in_class_folders(usable_feature_rows(spark, data_dir).select("path", "features"), CORPUS_ROOT)
    return materialise(rows.select("path", "split", "label", "features"))


def class_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the classes from the Training split's features and predict that of every Test image."""
    rows = labelled_features(spark, data_dir)
    learned = classes.fit_classes(rows.where("split = 'Training'"))
    return rows.where("split = 'Test'").select("path", "label", learned.predict("features").alias("predicted"))


def compare_models(listing: DataFrame, models: list, root: str = CORPUS_ROOT) -> list[tuple[int, int, float | None]]:
    """For each network: Training images, Test images, and the share of these nearest to their own class's mean.

    Every file is read and decoded once and goes through all networks. Their features are
    stored once; class means are sums that the tasks compute, and the Test images of a class
    without Training images count as wrong.
    """
    columns = [f"model_{i}" for i in range(len(models))]
    scored = listing.select("path", "modificationTime", "length", inference.features_of_all(models, columns)(F.col("content")).alias("scores"))
    files = current_files(scored, ["path", "scores"]).where(F.col(f"scores.{columns[0]}").isNotNull())
    files = files.where(~paths.is_hidden_name(paths.file_name("path")))
    files = materialise(classes.in_class_folders(files, root).select("split", "label", "scores.*"))
    training, test = (files.where(F.col("split") == split) for split in ("Training", "Test"))
    means = training.groupBy("label").agg(*(Summarizer.mean(array_to_vector(F.col(c))).alias(c) for c in columns), F.count("*").alias("n")).collect()
    means.sort(key=lambda r: r["label"])
    counts = {"n_test": F.count("*")}
    if means:
        labels = [r["label"] for r in means]
        for c in columns:
            nearest = classes.nearest_mean(labels, np.stack([r[c].toArray() for r in means]))
            counts[c] = F.count_if(nearest.predict(c) == F.col("label"))
    found = test.agg(*(value.alias(name) for name, value in counts.items())).first().asDict()
    n_training, n_test = sum(r["n"] for r in means), found["n_test"]
    return [(n_training, n_test, found.get(c, 0) / n_test if n_test else None) for c in columns]


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the features of every model that isn't retired tell the corpus's classes apart."""
    rows = read_table(spark, data_dir, "feature_models").where("status != 'retired'").collect()  # a small registry
    schema = "model_id long, name string, version string, status string, n_training long, n_test long, accuracy double"
    found = compare_models(read_table(spark, data_dir, "image_files"), [inference.ConvModel.from_row(r) for r in rows]) if rows else []
    return spark.createDataFrame([(r.model_id, r.name, r.version, r.status, *f) for r, f in zip(rows, found, strict=True)], schema)


def misfiled_images(rows: DataFrame) -> DataFrame:
    """Rows (path, label, features) that lie nearer to another class's mean than to their own class's.

    A row is left out of its own class's mean. One alone in its class has none and is never
    returned, but its class can be suggested. ``rows`` must be materialised.
    """
    sums = classes.class_sums(rows, "features", "label")
    labels, n = sums["label"].to_numpy(object), sums["n"].to_numpy(float)
    total = np.stack(sums["sum"]) if len(sums) else np.zeros((0, 1))
    place = {label: i for i, label in enumerate(labels)}

    @pandas_udf("suggested string, own_distance double, suggested_distance double")
    def compare(own: pd.Series, features: pd.Series) -> pd.DataFrame:
        found = []
        means = total / n[:, None]
        for label, x in zip(own, features):
            at = place[label]
            away = np.linalg.norm(means - x, axis=1)
            away[at] = np.inf
            best = int(np.argmin(away))
            alone = n[at] < 2 or len(n) < 2
            found.append((labels[best], np.nan if alone else np.linalg.norm((total[at] - x) / (n[at] - 1) - x), away[best]))
        return pd.DataFrame(found, columns=["suggested", "own_distance", "suggested_distance"])

    compared = rows.select("path", "label", compare.asNondeterministic()("label", "features").alias("c")).select("path", "label", "c.*")
    return compared.where(~F.isnan("own_distance") & (F.col("suggested_distance") < F.col("own_distance")))


def misfiled_images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images still in the corpus whose stored features look more like another class than like their own."""
    present = read_table(spark, data_dir, "image_files").select("path").distinct()
    return misfiled_images(materialise(labelled_features(spark, data_dir).join(present, "path", "left_semi")))


def axis_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every number of axes: the variance that the scores keep and how well they tell classes apart.

    Axes and class means come from the Training split. Each Test row is scored once on all
    axes; distances then grow axis by axis, so all numbers of axes are judged in one pass.
    """
    rows = labelled_features(spark, data_dir)
    training = rows.where("split = 'Training'")
    width = training.select(F.size("features")).first()[0]
    model = reduce.fit(training, "features", width)
    kept = int(np.count_nonzero(model.variances > 1e-9 * model.variances[0]))
    projection, shares = model.projection()[:, :kept], np.cumsum(model.variances[:kept]) / model.variances.sum()
    sums = classes.class_sums(training, "features", "label")
    means = np.stack(sums["sum"]) / sums["n"].to_numpy(float)[:, None] @ projection
    labels = sums["label"].to_numpy(object)

    def judge(batches):
        right, seen = np.zeros(kept, np.int64), 0
        for batch in batches:
            for label, x in zip(batch["label"], batch["features"]):
                nearest = np.cumsum((means - x @ projection) ** 2, axis=1).argmin(axis=0)
                right += labels[nearest] == label
                seen += 1
        yield pd.DataFrame({"n_axes": np.arange(1, kept + 1), "right": right, "seen": seen})

    judged = rows.where("split = 'Test'").select("label", "features").mapInPandas(judge, "n_axes int, right long, seen long")
    share = F.element_at(F.lit(shares.tolist()), F.col("n_axes")).alias("variance_share")
    return judged.groupBy("n_axes").agg(F.sum("right").alias("right"), F.sum("seen").alias("seen")).select("n_axes", share, F.try_divide("right", "seen").alias("accuracy"))
