"""Similar images, by their stored features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions import paths
from featureflow.operators.neighbours import nearest_neighbours
from featureflow.plans.common import CORPUS_ROOT
from featureflow.plans.reduction import usable_feature_rows
from featureflow.session import materialise


def similar_images(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every Test image, the ``k`` Training images whose features of the active model are nearest."""
    rows = usable_feature_rows(spark, data_dir).select(F.col("path").alias("id"), "features", paths.split_from_path("path", CORPUS_ROOT).alias("split"))
    training = materialise(rows.where("split = 'Training'").select("id", "features"))
    found = nearest_neighbours(rows.where("split = 'Test'"), training, k)
    return found.select(F.col("id").alias("path"), "rank", F.col("match").alias("match_path"), paths.label_from_path("match").alias("match_label"), "distance")
