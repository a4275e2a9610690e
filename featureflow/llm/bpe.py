"""Exact byte-level BPE encoding in linear time, and decoding through an offset table.

A text is cut into pre-tokens. An Aho-Corasick automaton over the vocabulary finds the
longest token at every position of a pre-token. The encoder takes these greedily, and keeps
a token only if it is compatible with the one before it: the two would also stand side by
side after merging by rank. Where none fits, it steps back and tries the next shorter token.
Positions that led nowhere are remembered, so none is tried twice. The result is the token
sequence that merging by rank gives.

Decoding looks up where each token's bytes start and end in one string that holds all of
them, and gathers the bytes of many documents at once.
"""

from __future__ import annotations

import hashlib
import json

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from featureflow.llm.common import Remembered, map_texts

#: How byte-level BPE cuts a text into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""

#: Encoded pre-tokens, and checked pairs of tokens, that a worker remembers.
REMEMBERED = 200_000


def byte_characters() -> str:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the code points from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class Vocabulary:
    """Tokens of a byte-level BPE file as bytes, with their merges.

    Token ids must follow the merge order, single bytes first, as byte-level files have them.
    """

    def __init__(self, content: bytes):
        spec = json.loads(content)
        to_byte = {ord(c): b for b, c in enumerate(byte_characters())}
        raw = lambda token: token.translate(to_byte)
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in what stands beside them aren't supported")
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merged = {(ids[a], ids[b]): ids[a + b] for a, b in merges}
        if list(self.merged.values()) != sorted(self.merged.values()):
            raise ValueError("token ids don't follow the merge order")
        self.ids = {raw(t): i for t, i in ids.items() if t not in self.special}
        self.halves = {i: pair for pair, i in self.merged.items()}
        texts = {i: t.encode("latin-1") for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.blob = np.frombuffer(b"".join(texts.get(i, b"") for i in range(max(texts) + 1)), np.uint8)
        self.offsets = np.cumsum([0, *(len(texts.get(i, b"")) for i in range(max(texts) + 1))])

    def decode_bytes(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens' bytes in a row, and how many each token has."""
        starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(lengths)
        return self.blob[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)], lengths


class Encoder:
    """Encodes texts and decodes token ids with one vocabulary."""

    def __init__(self, content: bytes):
        self.vocabulary = v = Vocabulary(content)
        self._find = ahocorasick.Automaton()
        for token, i in v.ids.items():
            self._find.add_word(token, (len(token), i))
        self._find.make_automaton()
        self._length = {i: len(t) for t, i in v.ids.items()}
        self._shorter: dict[int, int | None] = {}
        self._text = {i: t for t, i in v.ids.items()}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._known = Remembered(self._listed, REMEMBERED)
        self._pre_token = regex.compile(PRE_TOKEN)
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(v.special, key=len, reverse=True))) + ")") if v.special else None

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that the token starts with."""
        if token not in self._shorter:
            text = self._text[token]
            self._shorter[token] = next((self.vocabulary.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.vocabulary.ids), None)
        return self._shorter[token]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves the two tokens side by side.

        Undoes the merges of both tokens, latest first. If any pair that met at the border on
        the way could have merged before the merge that covered it, the tokens aren't stable.
        """
        key = (left, right)
        if (known := self._pairs.get(key)) is not None:
            return known
        merged, halves, covered = self.vocabulary.merged, self.vocabulary.halves, len(self.vocabulary.offsets)
        while stable := merged.get((left, right), covered) >= covered:
            if left in halves and (left > right or right not in halves):
                covered, left = left, halves[left][1]
            elif right in halves:  # of two equal pairs the left one merges first
                covered, right = right + 1, halves[right][0]
            else:
                break
        if len(self._pairs) >= REMEMBERED:
            self._pairs.clear()
        self._pairs[key] = stable
        return stable

    def encode_pre_token(self, pre_token: str) -> list[int]:
        """Tokens of one pre-token."""
        text = pre_token.encode().decode("latin-1")
        longest = [0] * len(text)
        for end, (length, token) in self._find.iter(text):
            longest[end - length + 1] = token  # later matches with this start are longer
        tokens, length = [], self._length
        dead, at, token = bytearray(len(text) + 1), 0, longest[0]
        while at < len(text):
            last = tokens[-1] if tokens else None
            while token is not None and (dead[at + length[token]] or last is not None and not self._compatible(last, token)):
                token = self._next_shorter(token)
            if token is None:
                dead[at] = 1
                token = tokens.pop()
                at -= length[token]
            else:
                tokens.append(token)
                at += length[token]
                token = longest[at] if at < len(text) else None
        return tokens

    def _listed(self, pre_token: str) -> tuple[str, bytes]:
        """The pre-token's ids as decimals joined by commas and as 32-bit integers."""
        ids = self.encode_pre_token(pre_token)
        return ",".join(map(str, ids)), np.array(ids, np.int32).tobytes()

    def _pieces(self, text: str) -> list[tuple[str, bytes]]:
        if self._special and any(s in text for s in self.vocabulary.special):
            special = self.vocabulary.special
            parts = [[(str(special[p]), np.int32(special[p]).tobytes())] if p in special else self._pieces(p) for p in self._special.split(text)]
            return [piece for part in parts for piece in part]
        return list(map(self._known.__getitem__, self._pre_token.findall(text)))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; a null text has none."""
        return np.frombuffer(b"".join(ids for _, ids in self._pieces(text or "")), np.int32)

    def encode_listed(self, text: str | None) -> tuple[str, np.ndarray]:
        """The ids as decimals joined by commas, and as an array."""
        pieces = self._pieces(text or "")
        return ",".join([listed for listed, _ in pieces]), np.frombuffer(b"".join([ids for _, ids in pieces]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return self.vocabulary.decode_bytes(np.asarray(ids, np.int64))[0].tobytes().decode("utf-8", "replace")


def _encode(content: bytes):
    encoder = Encoder(content)

    def columns(texts: list[str | None]):
        return [[encoder.encode(t) for t in texts]]

    return columns


def _encode_checked(content: bytes):
    encoder = Encoder(content)

    def columns(texts: list[str | None]):
        ids = [encoder.encode(t) for t in texts]
        return [ids, list(map(len, ids)), [encoder.decode(i) == (t or "") for i, t in zip(ids, texts, strict=True)]]

    return columns


def _decode(content: bytes):
    vocabulary = Vocabulary(content)

    def columns(token_lists: list[list[int] | None]):
        return [[vocabulary.decode_bytes(np.array(ids or [], np.int64))[0].tobytes().decode("utf-8", "replace") for ids in token_lists]]

    return columns


def _round_trip(content: bytes):
    encoder = Encoder(content)
    digest = lambda data: hashlib.sha256(data).hexdigest()

    def columns(texts: list[str | None]):
        listed, ids = zip(*map(encoder.encode_listed, texts), strict=True)
        data, lengths = encoder.vocabulary.decode_bytes(np.concatenate(ids))
        ends = np.cumsum([0, *map(len, ids)])
        cuts = np.concatenate([[0], np.cumsum(lengths)])[ends]
        decoded = [data[a:b].tobytes().decode("utf-8", "replace").encode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return [list(map(len, ids)), [digest(s.encode()) for s in listed], list(map(digest, decoded))]

    return columns


def encode_texts(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each document's text (null: none).

    ``tokenizer`` is the content of a byte-level BPE file. Strings of special tokens inside
    a text become those tokens, and none are added.
    """
    return map_texts(docs, _encode, tokenizer, {"ids": pa.list_(pa.int32())})


def encode_checked(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """``encode_texts`` with ``n_tokens`` and ``restored``: whether decoding the ids gives the text back."""
    return map_texts(docs, _encode_checked, tokenizer, {"ids": pa.list_(pa.int32()), "n_tokens": pa.int64(), "restored": pa.bool_()})


def decode_texts(encoded: DataFrame, tokenizer: bytes) -> DataFrame:
    """``doc_id`` and ``text`` for the ``ids`` of each row; null ids give an empty text."""
    return map_texts(encoded.select("doc_id", encoded["ids"].alias("text")), _decode, tokenizer, {"text": pa.string()})


def verify_round_trip(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Encode and decode every text: the number of tokens, and digests of ids and decoded text."""
    return map_texts(docs, _round_trip, tokenizer, {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()})
