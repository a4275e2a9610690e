"""The text operators over the stored tables, with production parameters.

Each function takes (spark, data_dir), reads whole tables below ``data_dir`` and returns
one operator's full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm import bpe, decontamination, inner_products, language_mix, personal_data, quality_model, quality_rules, repeated_passages, samples, simhash, token_counts, toxicity
from featureflow.llm.common import tokenizer_file
from featureflow.sources.tables import read_table


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the quality rules, with the counts behind the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document."""
    return personal_data.detect_personal_data(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary, decode it, and give digests of both."""
    return bpe.verify_round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens in the 49k vocabulary with word ends."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near copies among all documents: three-word shingles, at most two differing bits."""
    return simhash.group_near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain to at least four fifths."""
    return decontamination.find_contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = samples.fold(4) == 2
    model = language_mix.fit_languages(docs.where(~held_out))
    return language_mix.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learning from four of five folds of the labels."""
    docs, held_out = read_table(spark, data_dir, "documents"), samples.fold(5) == 0
    model = quality_model.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality_model.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 13 words or more that an earlier document also has."""
    kept = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, learning from three of four folds of the labels."""
    docs, held_out = read_table(spark, data_dir, "documents"), samples.fold(4) == 2
    weights = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten best inner products with every hundredth one."""
    return inner_products.find_highest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)
