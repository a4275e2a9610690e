"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mask, tokenise.

Each stage is a function of (spark, docs, data_dir) that returns the documents it keeps, with
the columns of ``documents``; the last returns the checked tokens. Every stage's result is
written as Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm import bpe, decontamination, personal_data, quality_rules, simhash
from featureflow.llm.common import tokenizer_file
from featureflow.session import new_folder
from featureflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark")).select(*docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts and bring their lengths up to date."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    return bpe.encode_checked(docs, tokenizer)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_private_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
