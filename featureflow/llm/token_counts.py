"""Exact token counts without encoding most words.

Most words of a text are one token. Which vocabulary strings encode alone as a single token
is proved once, by merging each of them; a pre-token found in that set counts as one. Only
the other pre-tokens are merged, and their counts are remembered.
"""

from __future__ import annotations

import functools
import json
import pickle
import unicodedata
from itertools import filterfalse

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featureflow.llm.bpe import byte_characters
from featureflow.llm.common import Remembered, map_texts

#: How the tokenizer cuts a lower-cased text into pre-tokens; white space is dropped.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"

#: Merged pre-tokens that a worker remembers.
REMEMBERED = 200_000


@functools.lru_cache(maxsize=2)
def whole_tokens(tokenizer: bytes) -> frozenset[str]:
    """The pre-tokens that are proved to encode as one token of their own."""
    spec = json.loads(tokenizer)
    suffix = spec["model"]["end_of_word_suffix"] or ""
    special = {t["content"] for t in spec["added_tokens"]}
    model = Tokenizer.from_str(tokenizer.decode()).model
    to_byte = {ord(c): b for b, c in enumerate(byte_characters())}
    proved = set()
    for token in spec["model"]["vocab"]:
        word = token.removesuffix(suffix)
        if token.endswith(suffix) and word and token not in special and len(model.tokenize(word)) == 1:
            try:
                proved.add(word.translate(to_byte).encode("latin-1").decode())
            except UnicodeDecodeError:
                continue  # part of a character is never a pre-token
    return frozenset(proved)


class TokenCounter:
    """Counts the tokens of texts as the tokenizer's library does, special strings included."""

    def __init__(self, tokenizer: bytes, proved: frozenset[str]):
        special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
        self._library = Tokenizer.from_str(tokenizer.decode())
        self._characters = dict(enumerate(byte_characters()))
        self._merged = Remembered(self._merge, REMEMBERED)
        self._proved = proved
        self._pre_tokens = regex.compile(PRE_TOKEN).findall
        self._special = special
        self._split = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self._special):
            parts = self._split.split(text)
            return len(parts) - 1 + sum(map(self._plain, parts))
        return self._plain(text)

    def _plain(self, text: str) -> int:
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        # the tokenizer lowers each character alone, without the rule for a word's last sigma
        lowered = text.replace("Σ", "σ").lower()
        pre_tokens = self._pre_tokens(lowered)
        rest = list(filterfalse(self._proved.__contains__, pre_tokens))
        return len(pre_tokens) - len(rest) + sum(map(self._merged.__getitem__, rest))

    def _merge(self, pre_token: str) -> int:
        return len(self._library.model.tokenize(pre_token.encode().decode("latin-1").translate(self._characters)))


def _count(payload: bytes):
    counter = TokenCounter(*pickle.loads(payload))

    def columns(texts: list[str | None]):
        return [[len(t.encode()) if t else 0 for t in texts], list(map(counter.count, texts))]

    return columns


def count_tokens(docs: DataFrame, tokenizer: bytes, limit: int = 2048) -> DataFrame:
    """One row per document: UTF-8 bytes, tokens, and whether these exceed ``limit``.

    ``tokenizer`` is the content of a BPE file with word ends. A null text counts as empty.
    """
    payload = pickle.dumps((tokenizer, whole_tokens(tokenizer)))
    counted = map_texts(docs, _count, payload, {"n_bytes": pa.int64(), "n_tokens": pa.int64()})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
