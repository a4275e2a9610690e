"""Session helpers: the shared scratch folder and shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()
_lock = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write materialised tables, model files and stream checkpoints below it, so
    that a lost executor never takes work with it. Only a local-mode session without
    the setting gets a fresh folder of its own, which is then set on the context.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="featureflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def materialise(df):
    """Cut the lineage with a reliable checkpoint in the cluster's checkpoint folder.

    Lost executors then cost a re-read of the checkpoint, never a recomputation of an
    expensive upstream plan such as image featurisation or a random draw.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder URI below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``featureflow`` importable on every Python worker, once per application."""
    sc = spark.sparkContext
    app = sc.applicationId
    with _lock:
        if app in _shipped:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="featureflow-py-"), "featureflow.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(package_dir):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        sc.addPyFile(archive)
        _shipped.add(app)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so Python's own file functions can use a local URI."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri
