"""Language identification by a mixture over each document's words.

Every word gets a likelihood under each language from counts of its letter n-grams. A
document is a mixture of languages: expectation-maximisation estimates which share of its
words each contributes. Languages enter a document's set one by one, the likeliest first,
as long as the gain in log-likelihood outweighs a penalty that grows with the number of
languages. All documents of a batch are estimated together.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.llm.common import map_texts, slices
from featureflow.llm.samples import labelled_sample
from featureflow.session import ship_package

#: N-grams are counted by hash, in this many buckets for each language.
BUCKETS = 1 << 15
STEPS = 8
UNKNOWN = "und"

_WORDS = regex.compile(r"\p{L}+")


def word_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter trigrams of the texts' words, as buckets.

    Also where each word's trigrams begin and how many words each text has. A word counts
    with the space before and after it, so short words have trigrams too.
    """
    words = [_WORDS.findall(t.lower()) if t else [] for t in texts]
    counts = np.array(list(map(len, words)))
    letters = " ".join(w for found in words for w in found)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32) if letters else np.zeros(0, np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(17)).astype(np.int64), np.flatnonzero(codes[:-2] == 32), counts


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, column=1):
            texts, langs = part.column(1).to_pylist(), part.column(2).to_pylist()
            for lang in set(langs):
                grams, _, _ = word_grams([t for t, k in zip(texts, langs, strict=True) if k == lang])
                totals[lang] = totals.get(lang, 0) + np.bincount(grams, minlength=BUCKETS)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "bucket": seen, "n": counts[seen].astype(np.int64)})


def fit_languages(docs: DataFrame, rows: int = 3000) -> tuple[list[str], np.ndarray]:
    """The languages and their n-grams' log-probabilities, buckets by languages.

    ``docs`` has doc_id, text and lang. At most ``rows`` documents of each language are
    counted, in whole; counts are summed on the workers, and what reaches the driver is
    bounded by the buckets. Without a row that has a text and a language, none are learned.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, docs.select("doc_id", "lang"), "lang", rows, per_label=True)
    summed = sample.mapInArrow(_count_grams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in summed})
    counts = np.full((BUCKETS, len(languages)), 0.5)
    for r in summed:
        counts[r["bucket"], languages.index(r["lang"])] += r["n"]
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _mix(likelihood: np.ndarray, starts: np.ndarray, counts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document, and the documents' log-likelihood."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        given = likelihood * np.repeat(share, counts, axis=0)
        given /= given.sum(axis=1, keepdims=True)
        share = np.add.reduceat(given, starts, axis=0) / counts[:, None]
    total = np.einsum("wl,wl->w", likelihood, np.repeat(share, counts, axis=0))
    return share, np.add.reduceat(np.log(total, dtype=np.float64), starts)


def language_shares(texts: list[str | None], log_probability: np.ndarray) -> np.ndarray:
    """For each text the share of its words in each language; all zero if it has no letter."""
    grams, word_starts, counts = word_grams(texts)
    shares = np.zeros((len(texts), log_probability.shape[1]), np.float32)
    present = np.flatnonzero(counts)
    if not shares.size or not len(present):
        return shares
    words = np.add.reduceat(log_probability[grams], word_starts, axis=0)
    # a floor keeps a word that one language has never seen from ruling it out alone
    likelihood = np.exp(np.maximum(words - words.max(axis=1, keepdims=True), -12)).astype(np.float32)
    counts = counts[present]
    starts = np.cumsum(counts) - counts
    all_shares, _ = _mix(likelihood, starts, counts, np.ones((len(present), shares.shape[1]), np.float32))
    order = np.argsort(-all_shares, axis=1, kind="stable")
    rank = np.argsort(order, axis=1, kind="stable")

    open_ = np.arange(len(present))  # documents whose set may still grow
    best = np.full(len(present), -np.inf)
    for size in range(1, shares.shape[1] + 1):
        rows = np.repeat(np.isin(np.arange(len(present)), open_), counts)
        n = counts[open_]
        found, fit = _mix(likelihood[rows], np.cumsum(n) - n, n, (rank[open_] < size).astype(np.float32))
        fit -= size * np.log(n + 1)
        better = fit > best[open_]
        open_, found, fit = open_[better], found[better], fit[better]
        best[open_] = fit
        shares[present[open_]] = found
        if not len(open_):
            break
    return shares


def _predict(payload: bytes):
    languages, log_probability = pickle.loads(payload)

    def columns(texts: list[str | None]):
        shares = language_shares(texts, log_probability)
        score = shares.max(axis=1, initial=0)
        main = [languages[s.argmax()] if best > 0 else UNKNOWN for s, best in zip(shares, score, strict=True)]
        listed = [",".join(f"{languages[k]}:{s[k]:.2f}" for k in np.argsort(-s, kind="stable") if s[k] >= 0.005) for s in shares]
        return [main, np.minimum(score, 1).astype(np.float64), listed]

    return columns


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """One row per document: its main language, that language's share of the words, and all shares.

    A text that is null or has no letter gets the language ``und`` and the score 0, as does
    every text if the model has learned no language.
    """
    return map_texts(docs, _predict, pickle.dumps(model), {"lang_pred": pa.string(), "score": pa.float64(), "languages": pa.string()})
