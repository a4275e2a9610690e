"""Comparing Spark results with DuckDB over the same tables."""

import math

import duckdb
import numpy as np
import pandas as pd

from featureflow.functions import codecs

TABLES = ["image_files", "feature_rows", "feature_models", "store_objects", "store_events", "embeddings"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits=6):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, digits) for x in v)
    if v is None or v is pd.NaT:
        return ("null",)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            # toPandas turns a null in an integer column into NaN; compare both as null
            return ("null",)
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")).value // 1000
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if not isinstance(v, str) and pd.isna(v):
        return ("null",)
    return v


def rows(pdf: pd.DataFrame, cols, digits=6):
    return sorted((tuple(norm(x, digits) for x in r) for r in pdf[cols].itertuples(index=False)), key=repr)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, digits=6):
    cols = list(got.columns)
    assert cols == list(expected.columns)
    a, b = rows(got, cols, digits), rows(expected, cols, digits)
    assert len(a) == len(b)
    assert a == b


def current_images(data_dir: str) -> pd.DataFrame:
    """The current version of every stored file, its place in the corpus, and its pixels or None."""
    files = pd.read_parquet(f"{data_dir}/image_files.parquet")
    files = files.sort_values("modificationTime").groupby("path").tail(1).reset_index(drop=True)
    parts = files["path"].str.removeprefix("s3a://example-produce-corpus/fruit-set/").str.split("/")
    files["split"], files["label"], files["name"] = parts.str[0], files["path"].str.split("/").str[-2], parts.str[-1]
    files["in_class_folder"] = (parts.str.len() == 3) & files["path"].str.startswith("s3a://example-produce-corpus/fruit-set/")
    files["visible"] = ~files["name"].str.startswith(("_", ".")) & (files["length"] > 0)
    files["pixels"] = pd.Series([codecs.decode(c) for c in files["content"]], dtype=object)
    return files
