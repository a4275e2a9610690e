"""Remove passages that repeat across documents, by super-k-mer partitioning.

A passage repeats if a window of 13 words also starts in a document with a smaller id. Each
window has a minimiser, the least hash among its short word groups, so equal windows have
equal minimisers. Consecutive windows that share one travel as a single packed string to the
minimiser's bucket, where sorting brings equal windows together.

A first pass over the minimisers alone finds those that several documents have, and a bit set
of these keeps the strings of most others at home. Copies of a string are combined
before they travel. A bucket of very many different strings, such as that of a line which
stands between different words in most documents, is split into one bucket per window.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from featureflow.llm.common import sent_if_small, slices
from featureflow.session import materialise, new_folder, ship_package

WINDOW = 13
#: Words of the groups among which a window's minimiser is chosen.
GROUP = 5
#: Most windows in a packed string.
LONGEST_RUN = 256
#: Different strings from which on a bucket is split.
CROWD = 1000

#: Bytes of packed strings among which a task combines copies before they travel.
COMBINED_BYTES = 32 << 20

#: A bit set has at least 32 bits for each of its hashes, up to 2 ** MOST_BITS in all. The
#: fuller it is, the more travels that need not; it never holds back what must.
MOST_BITS = 29

_ODD = np.uint64(0x9E3779B97F4A7C15)


def split_runs(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts, given as lists of words, into runs of consecutive windows that share a minimiser.

    Returns for each run its text, first word, number of windows and minimiser. Texts of
    fewer words than a window have no run.
    """
    counts = np.array(list(map(len, words)), np.int64)
    hashes = np.fromiter((h for found in words for h in map(xxhash.xxh64_intdigest, found)), np.uint64, counts.sum())
    if len(hashes) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    groups = np.zeros(len(hashes) - GROUP + 1, np.uint64)
    for k in range(GROUP):
        groups = (groups ^ hashes[k : k + len(groups)]) * _ODD
        groups ^= groups >> np.uint64(29)
    windows = len(hashes) - WINDOW + 1
    least = functools.reduce(np.minimum, (groups[k : k + windows] for k in range(WINDOW - GROUP + 1))).view(np.int64)

    text = np.repeat(np.arange(len(words)), counts)
    at = np.flatnonzero(text[:windows] == text[WINDOW - 1 :])
    text, least = text[at], least[at]
    place = at - (np.cumsum(counts) - counts)[text]
    begins = np.ones(len(at), bool)
    begins[1:] = (np.diff(least) != 0) | (np.diff(text) != 0) | (place[1:] % LONGEST_RUN == 0)
    starts = np.flatnonzero(begins)
    return text[starts], place[starts], np.diff(starts, append=len(at)), least[starts]


def _split(texts: pa.Array) -> list[list[bytes]]:
    return [t.encode().split() if t else [] for t in texts.to_pylist()]


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            text, _, _, least = split_runs(_split(part.column(1)))
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), pa.array(least)], ["doc_id", "minimiser"])


def _pack_runs(shared: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = _split(part.column(1))
            runs = split_runs(words)
            text, first, windows, least = (r[_in_bit_set(shared, runs[3])] for r in runs)
            ends = first + windows + WINDOW - 1
            packed = [b" ".join(words[t][a:b]) for t, a, b in zip(text.tolist(), first.tolist(), ends.tolist(), strict=True)]
            ids, versions = (part.column(c).take(pa.array(text)) for c in (0, 2))
            columns = [ids, versions, pa.array(first), pa.array(least), pa.array(packed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "start", "bucket", "packed"])


def _bit_set(hashes: DataFrame) -> np.ndarray:
    """The hashes in the only column of ``hashes`` as a bit set, in 64-bit parts."""
    value, folder = F.col(hashes.columns[0]), new_folder(hashes.sparkSession, "hashes")
    hashes.write.parquet(folder)
    hashes = hashes.sparkSession.read.parquet(folder)
    bits = min(max((32 * hashes.count()).bit_length(), 10), MOST_BITS)
    part = F.shiftright(value.bitwiseAND((1 << bits) - 1), 6).alias("part")
    parts = hashes.select(part, value.bitwiseAND(63).cast("int").alias("bit")).groupBy("part").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    found = np.zeros(1 << bits - 6, np.int64)
    found[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return found


def _in_bit_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bits[hashes >> 6 & len(bits) - 1] >> (hashes & 63) & 1 > 0


def _shared_minimisers(docs: DataFrame) -> np.ndarray:
    """Bit set of the minimisers that more than one document has."""
    found = docs.select("doc_id", "text").mapInArrow(_minimisers, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, minimiser long")
    shared = found.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return _bit_set(shared.select("minimiser"))


def _combine_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join equal strings of a task's rows, a bounded amount at a time."""
    held = []

    def combined():
        table = pa.Table.from_batches(held).group_by(["bucket", "packed"]).aggregate([("low", "min"), ("high", "max")])
        held.clear()
        yield from table.rename_columns(["bucket", "packed", "low", "high"]).to_batches()

    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > COMBINED_BYTES:
            yield from combined()
    if held:
        yield from combined()


def _windows(packed: str) -> Column:
    """The windows of a packed string, in order."""
    words = F.split(packed, " ")
    return F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.array_join(F.slice(words, i + 1, WINDOW), " "))


def stretches(hits: str) -> Column:
    """Repeated windows of a string, in order, as stretches of consecutive ones with the same first document.

    A string's stretches are found once, and each document that has the string then handles a few
    of them instead of all its windows.
    """

    def apart(i: Column) -> Column:
        this, before = F.get(hits, i), F.get(hits, i - 1)
        return F.coalesce((this["step"] != before["step"] + 1) | (this["first"] != before["first"]), F.lit(True))

    begins, ends = F.filter(hits, lambda _, i: apart(i)), F.filter(hits, lambda _, i: apart(i + 1))
    return F.zip_with(begins, ends, lambda b, e: F.struct(b["step"].alias("begin"), e["step"].alias("end"), b["first"].alias("first")))


def _split_crowded(runs: DataFrame) -> DataFrame:
    """Give every window of a bucket with too many different strings a bucket of its own."""
    crowded = runs.select("bucket", "run").distinct().groupBy("bucket").count().where(F.col("count") > CROWD).select("bucket")
    crowded = sent_if_small(materialise(crowded))
    single = runs.join(crowded, "bucket", "left_semi").select("doc_id", "version", "start", F.posexplode(_windows("packed")).alias("step", "packed"))
    single = single.select("doc_id", "version", (F.col("start") + F.col("step")).alias("start"), F.xxhash64(F.lit(WINDOW), "packed").alias("bucket"), "packed", F.xxhash64("packed").alias("run"))
    return runs.join(crowded, "bucket", "left_anti").select(single.columns).union(single)


def find_repeats(docs: DataFrame) -> DataFrame:
    """Passages of documents whose windows also start in a document with a smaller id.

    One row per document with its ``doc_id``, ``version``, and ``begins`` and ``ends``, the first
    word of each passage and that of its last window.

    ``version`` is the text's hash, which tells rows with the same id apart. Documents without
    such a passage have no row.
    """
    ship_package(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("version"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long, start long, bucket long, packed string"
    packed = docs.mapInArrow(functools.partial(_pack_runs, _shared_minimisers(docs)), schema)
    folder = new_folder(docs.sparkSession, "packed-windows")
    packed.write.parquet(folder)
    runs = _split_crowded(docs.sparkSession.read.parquet(folder).withColumn("run", F.xxhash64("packed")))

    strings = runs.select("bucket", "packed", F.col("doc_id").alias("low"), F.col("doc_id").alias("high"))
    strings = strings.mapInArrow(_combine_copies, strings.schema).repartition("bucket")
    strings = strings.groupBy("bucket", "packed").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    windows = strings.select("bucket", F.xxhash64("packed").alias("run"), "low", "high", F.posexplode(_windows("packed")).alias("step", "window"))
    equal = Window.partitionBy("bucket", "window")
    counted = windows.select("bucket", "run", "step", F.min("low").over(equal).alias("first"), F.max("high").over(equal).alias("last"))
    hits = counted.where("first < last").groupBy("bucket", "run").agg(F.sort_array(F.collect_list(F.struct("step", "first"))).alias("hits"))
    hits = materialise(hits.select("bucket", "run", stretches("hits").alias("hits")))

    later = F.filter("hits", lambda h: h["first"] < F.col("doc_id"))
    found = runs.select("doc_id", "version", "start", "bucket", "run").join(hits, ["bucket", "run"])
    placed = F.transform(later, lambda h: F.struct((F.col("start") + h["begin"]).alias("begin"), (F.col("start") + h["end"]).alias("end")))
    found = found.select("doc_id", "version", placed.alias("found")).where(F.size("found") > 0)
    found = found.groupBy("doc_id", "version").agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("found"))
    apart = lambda i: F.coalesce(F.get("found", i)["begin"] - F.get("found", i - 1)["end"] > WINDOW, F.lit(True))
    begins, ends = F.filter("found", lambda _, i: apart(i)), F.filter("found", lambda _, i: apart(i + 1))
    return found.select("doc_id", "version", begins["begin"].alias("begins"), ends["end"].alias("ends"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            totals, removed, kept = [], [], []
            for words, begins, ends in zip(_split(part.column(1)), part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True):
                keeps = np.ones(len(words), bool)
                if begins:
                    for begin, end in zip(begins, ends, strict=True):
                        keeps[begin : end + WINDOW] = False
                    words = [w for w, keep in zip(words, keeps.tolist(), strict=True) if keep]
                totals.append(len(keeps))
                removed.append(len(keeps) - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(totals), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def split_texts(texts: DataFrame, repeats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts without a repeat, and those that have one (or, rarely, share a bit with one that has)."""
    key = F.xxhash64("doc_id", "version")
    bits = _bit_set(repeats.select(key.alias("key")))

    @pandas_udf("boolean")
    def marked(keys: pd.Series) -> pd.Series:
        return pd.Series(_in_bit_set(bits, keys.to_numpy()))

    return texts.where(~marked(key)), texts.where(marked(key))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: its words, how many of them were removed, and the text that is left.

    Every word goes that a repeated window covers; the first document with a window keeps it.
    Kept words are joined by one space. A null text counts as empty, a document without an id
    is kept whole, and rows that share an id don't count as repeats of each other.

    Passages go to where the texts are read. If they are too many to be sent everywhere, only
    the texts that have some are shuffled.
    """
    repeats = materialise(find_repeats(docs))
    texts, sent = docs.select("doc_id", "text", F.xxhash64("text").alias("version")), sent_if_small(repeats)
    if sent is repeats:
        whole, others = split_texts(texts, repeats)
        texts = others.join(repeats, ["doc_id", "version"], "left").unionByName(whole, allowMissingColumns=True)
    else:
        texts = texts.join(sent, ["doc_id", "version"], "left")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return texts.select("doc_id", "text", "begins", "ends").mapInArrow(_remove, schema)
