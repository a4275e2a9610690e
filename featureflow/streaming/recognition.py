"""Naming the produce in photographs as they arrive, by the classes of the labelled corpus.

A photograph gets the class whose images' mean feature vector is nearest. Its own folder has no
say, so photographs may land unsorted. The classes are learned once when the job starts; a job
that restarts learns them anew from the corpus as it then is.

Spark decodes JPEG only when it reads image files. Each micro-batch's photographs are therefore
written out as files, read back through the image source, and deleted again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featureflow.functions import paths
from featureflow.operators import classes, inference
from featureflow.plans.jobs import whole_images
from featureflow.session import materialise, new_folder
from featureflow.sources import files as filesrc
from featureflow.sources.tables import current_contents, current_files
from featureflow.streaming import jobs

RECOGNITION_SCHEMA = "path string, predicted string, source_mtime timestamp"


def learn_corpus_classes(listing: DataFrame, model: inference.ConvModel, root: str) -> classes.LinearClassifier:
    """The mean features of every class of the Training split, from its visible, decodable current files.

    Files are scored where they are read and summed per class in every task, so neither file
    bytes nor features are shuffled before the sums.
    """
    scored = listing.select("path", "modificationTime", inference.features_column(model, F.col("content")).alias("features"))
    files = current_files(scored, ["path", "features"])
    files = files.where(F.col("features").isNotNull() & ~paths.is_hidden_name(paths.file_name("path")))
    sums = classes.class_sums(classes.in_class_folders(files, root).where("split = 'Training'"), "features", "label")
    if sums.empty:
        raise classes.NoTrainingRowsError(f"no decodable image in a class folder of {root}/Training")
    return classes.nearest_mean(sums["label"].tolist(), np.stack(sums["sum"]) / sums["n"].to_numpy(float)[:, None])


def _recognise(photos: DataFrame, load, learned: classes.LinearClassifier) -> DataFrame:
    """Add ``predicted`` to photographs with a ``content``: null for those that aren't whole images."""
    spark = photos.sparkSession
    named = photos.withColumn("_file", F.sha2("path", 256))
    folder = new_folder(spark, "arrived-photos")
    filesrc.write_file_tree(named.where("length > 0"), folder, "_file", "content")
    try:
        images = whole_images(spark, folder)
        scored = images.select(paths.file_name("path").alias("_file"), inference.image_features_with(load, F.col("image")).alias("features"))
        scored = materialise(scored).where(F.col("features").isNotNull())
    finally:
        filesrc.remove_made_folder(folder)
    predicted = scored.select("_file", learned.predict("features").alias("predicted"))
    return named.drop("content").join(predicted, "_file", "left").drop("_file")


def _recognition_batches(load, learned: classes.LinearClassifier, table: str, quarantine: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        visible = batch.where(~paths.is_hidden_name(paths.file_name("path")))
        latest = current_contents(visible, ["path", "modificationTime", "length", "content"])
        found = _recognise(latest, load, learned).withColumn("_present", F.col("predicted").isNotNull())
        jobs.write_changes(table)(found.withColumnRenamed("modificationTime", "source_mtime"), batch_id)
        jobs.write_unreadable(batch.sparkSession, table, quarantine, batch_id)

    return apply


def run_photo_recognition(spark: SparkSession, landing: str, corpus: DataFrame, model: Row, root: str, table: str,
                          quarantine: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keep the class of every photograph landing in ``landing`` in ``table``: one row per path.

    ``corpus`` is a listing of the labelled images below ``root``. The version of a photograph
    with the latest modification time counts, whenever it arrives. If that one is empty, cut off or no
    image, the path has no row, and ``quarantine`` names it with the reason.
    """
    network = inference.ConvModel.from_row(model)
    learned = learn_corpus_classes(corpus, network, root)
    batches = _recognition_batches(inference.broadcast_loader(spark, network), learned, table, quarantine)
    stream = jobs.read_landed(spark, landing, jobs.LISTING_SCHEMA, files_per_trigger)
    jobs.run_to_end(stream.writeStream.foreachBatch(batches), checkpoint)
    return jobs.read_present(spark, table, RECOGNITION_SCHEMA, ["path"], newest="source_mtime").select("path", "predicted")
