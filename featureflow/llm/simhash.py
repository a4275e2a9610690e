"""Near-duplicate groups by 64-bit SimHash and covering locality-sensitive hashing.

A fingerprint's bits are majority votes of its text's shingle hashes, so near copies differ
in few bits. Candidates come from several tables. Each table's key is the fingerprint under
one bit mask, and the masks are built so that whichever few bits two fingerprints differ in,
at least one mask leaves out all of them. Every pair within the radius therefore shares a
key in some table; no pair is missed.

Pairs are never written out. Inside a bucket, members that lie on opposite sides of a common
midpoint are linked through it: each emits the few fingerprints half the radius away in the
bits its mask leaves out. Only fingerprints within that distance can meet at a midpoint, so
these groups are small by construction, however many near copies a text has.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.llm.common import map_texts
from featureflow.llm.components import connected_components
from featureflow.session import materialise

BITS = 64
HASH_SEED = 42

_EACH_BYTE = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number; 0 if it has no word.

    Only A-Z are lower-cased. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
    # eight counters of a byte each are summed as one number, up to 255 hashes at a time
    lanes = np.add.reduceat(hashes >> _SHIFTS & _EACH_BYTE, np.arange(0, len(hashes), 255), axis=1)
    counts = lanes.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return int(np.packbits(counts.T.ravel() * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which, for any ``radius`` bits, at least one has none of them.

    Every bit position gets a non-zero vector of radius + 1 bits, and each non-zero vector
    makes a mask of the positions whose product with it is odd. Any ``radius`` vectors leave
    some non-zero vector with even products.
    """
    vectors = range(1, 1 << (radius + 1))
    position = [1 + i % len(vectors) for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (position[i] & v).bit_count() % 2) for v in vectors]


def _midpoints(mask: int, distance: int) -> list[int]:
    """Differences of up to ``distance`` bits among those that the mask leaves out."""
    free = [1 << i for i in range(BITS) if not mask >> i & 1]
    return [_signed(sum(bits)) for n in range(distance + 1) for bits in combinations(free, n)]


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links that join all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct values in ``fingerprint``. The links (``a``, ``b``) connect the
    same groups as all pairs within the radius would, directly or through another member.
    """
    masks = covering_masks(radius)
    keys = F.explode(F.array(*(F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("key")) for t, m in enumerate(masks))))
    members = prints.select("fingerprint", keys.alias("bucket")).select("fingerprint", "bucket.*")
    shared = members.groupBy("table", "key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    candidates = members.join(shared.select("table", "key"), ["table", "key"])

    def meet(distance: int) -> DataFrame:
        steps = F.lit(None)
        for t, m in enumerate(masks):
            steps = F.when(F.col("table") == t, F.lit(_midpoints(m, distance))).otherwise(steps)
        return candidates.select("fingerprint", F.explode(steps).alias("step")).select(F.col("fingerprint").bitwiseXOR(F.col("step")).alias("midpoint"), "fingerprint")

    # of two members an odd number of bits apart, one is a bit nearer to their midpoint
    near = meet(radius // 2)
    met = near.groupBy("midpoint").agg(F.collect_set("fingerprint").alias("members"), F.min("fingerprint").alias("a"))
    if radius % 2:
        far = meet(radius // 2 + 1).groupBy("midpoint").agg(F.collect_set("fingerprint").alias("members"))
        met = met.select("midpoint", "a").join(far, "midpoint")
    return met.where(F.size("members") > 1).select("a", F.explode("members").alias("b")).where("a != b").distinct()


def _fingerprints(shingle_words: bytes):
    words = int(shingle_words)
    # the same hash as Spark's xxhash64 of the text; a null hashes to the seed
    version = lambda t: np.uint64(HASH_SEED if t is None else xxhash.xxh64_intdigest(t.encode(), HASH_SEED)).astype(np.int64)
    return lambda texts: [[fingerprint(t, words) for t in texts], list(map(version, texts))]


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``version`` (hash of the text), ``fingerprint``, and the group's least of the first two, ``first``."""
    hashed = materialise(map_texts(docs, _fingerprints, str(shingle_words).encode(), {"fingerprint": pa.int64(), "version": pa.int64()}))
    prints = hashed.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "version")).alias("least"))
    roots = connected_components(link_fingerprints(prints.select("fingerprint"), max_bits))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least"
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("first"))
    return hashed.join(rooted.join(groups, "root").select("fingerprint", "first"), "fingerprint")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its ``fingerprint`` in hex and its group's least id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the least ``doc_id`` that links lead to. Null and empty texts share
    the fingerprint zero. Repeated rows each appear, in one group.
    """
    print_text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return _grouped(docs, shingle_words, max_bits).select("doc_id", print_text, F.col("first.doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group, that with the least id, in all its columns.

    Rows that share an id but not a text are told apart by the texts. Of rows equal in both,
    one is kept. A row without an id is always kept.
    """
    key = ["doc_id", "version"]
    groups = materialise(_grouped(docs, shingle_words, max_bits).where("doc_id IS NOT NULL").select(*key, (F.struct(*key) == F.struct("first.doc_id", "first.version")).alias("stays")))
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "doc_id", F.xxhash64("text").alias("version"))
    kept = row.join(groups.where("NOT stays").select(*key), key, "left_anti")
    repeated = materialise(groups.where("stays").groupBy(*key).count().where("count > 1").select(*key))
    if not repeated.isEmpty():
        kept = kept.join(repeated, key, "left_anti").unionByName(kept.join(repeated, key, "left_semi").dropDuplicates(key))
    return kept.select("row.*")
