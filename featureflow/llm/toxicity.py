"""Toxicity score by a bidirectional gated recurrent network with attention pooling.

A word enters the network as an embedding of its own beside the mean embedding of its letter
trigrams, so spellings that the model hasn't seen still resemble those it has. Gated
recurrent units read windows of words in both directions, attention weighs their states, and
one logit comes out for each window. Windows overlap and cover the whole text, and a text is
as toxic as its worst window. In training, each text is likewise represented by the window
that the network so far finds worst.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.llm.common import map_texts
from featureflow.llm.language_mix import BUCKETS, word_grams
from featureflow.llm.samples import labelled_sample

WINDOW, STRIDE = 48, 32
WORD_BUCKETS = 1 << 17
EMBEDDING, STATE = 12, 12

#: A step's windows are drawn evenly from both labels: in early rounds from all windows, later
#: from the worst of each text, looked for anew in each round.
EARLY_ROUNDS, ROUNDS, STEPS, BATCH, RATE, DECAY = 3, 6, 120, 64, 0.01, 1e-3
#: A word has an embedding of its own if at least this many texts of the sample have it.
LEAST_TEXTS = 8
SEED = 11

#: Characters of one piece of an excerpt, a little more than a window of words.
PIECE = 500

#: Words embedded and windows scored at once.
WORD_BLOCK, WINDOW_BLOCK = 1 << 16, 1 << 11

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Words:
    """The words of some texts, one after another, as bucket numbers of words and trigrams."""

    def __init__(self, texts: list[str | None]):
        self.grams, self.starts, self.counts = word_grams(texts)
        self.lengths = np.diff(self.starts, append=len(self.grams))
        mixing = np.random.default_rng(SEED).integers(0, 1 << 63, BUCKETS, np.uint64)
        hashes = np.add.reduceat(mixing[self.grams], self.starts) if len(self.starts) else np.zeros(0, np.uint64)
        self.words = (hashes >> np.uint64(20)).astype(np.int64) % WORD_BUCKETS

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word and number of words of each window; a text without a word has none."""
        n = np.where(self.counts > 0, 1 + np.maximum(0, -(-(self.counts - WINDOW) // STRIDE)), 0)
        text = np.repeat(np.arange(len(n)), n)
        step = (np.arange(n.sum()) - (np.cumsum(n) - n)[text]) * STRIDE
        return text, (np.cumsum(self.counts) - self.counts)[text] + step, np.minimum(WINDOW, self.counts[text] - step)

    def grams_of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Trigrams of the words at some places, where each word's begin, and how many it has."""
        lengths = self.lengths[at]
        begins = np.cumsum(lengths) - lengths
        return self.grams[np.arange(lengths.sum()) + np.repeat(self.starts[at] - begins, lengths)], begins, lengths

    def embed(self, weights: Weights, at: np.ndarray) -> np.ndarray:
        grams, begins, lengths = self.grams_of(at)
        letters = np.add.reduceat(weights["letters"][grams], begins, axis=0) / lengths[:, None].astype(np.float32)
        return np.hstack([weights["words"][self.words[at]], letters])


def new_weights() -> Weights:
    random = np.random.default_rng(SEED)
    draw = lambda scale, *shape: random.normal(scale=scale, size=shape).astype(np.float32)
    return {
        "words": draw(0.1, WORD_BUCKETS, EMBEDDING),
        "letters": draw(0.1, BUCKETS, EMBEDDING),
        # per direction: input, state and constant parts of the update, reset and new-state gates
        "input": draw(0.3, 2, 2 * EMBEDDING, 3 * STATE),
        "state": draw(0.3, 2, STATE, 3 * STATE),
        "gates": np.zeros((2, 1, 3 * STATE), np.float32),
        "attention": draw(0.3, 2 * STATE),
        "output": draw(0.3, 2 * STATE),
        "constant": np.zeros(1, np.float32),
    }


def _both_ways(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]])


def forward(weights: Weights, inputs: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, dict]:
    """Logits of windows, and the values that ``backward`` needs.

    ``inputs`` is words by windows by embedding; ``present`` marks the words that exist.
    """
    x, there = _both_ways(inputs), _both_ways(present)[..., None]
    state = np.zeros((2, inputs.shape[1], STATE), np.float32)
    states, steps = np.empty((2, *inputs.shape[:2], STATE), np.float32), []
    for t in range(len(inputs)):
        given = x[:, t] @ weights["input"] + weights["gates"]
        kept = state @ weights["state"]
        gates = _sigmoid(given[..., : 2 * STATE] + kept[..., : 2 * STATE])
        update, reset = gates[..., :STATE], gates[..., STATE:]
        new = np.tanh(given[..., 2 * STATE :] + reset * kept[..., 2 * STATE :])
        steps.append((state, update, reset, new, kept[..., 2 * STATE :]))
        state = np.where(there[:, t], new + update * (state - new), state)
        states[:, t] = state
    read = np.concatenate([states[0], states[1, ::-1]], axis=2)
    heed = np.where(present, read @ weights["attention"], -np.inf)
    heed = np.exp(heed - heed.max(axis=0))
    heed /= heed.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", heed, read)
    return pooled @ weights["output"] + weights["constant"], {"x": x, "there": there, "steps": steps, "read": read, "heed": heed, "pooled": pooled}


def backward(weights: Weights, seen: dict, error: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients of the weights and of the inputs, for the logits' gradient ``error``."""
    read, heed, x, there = seen["read"], seen["heed"], seen["x"], seen["there"]
    pooled = error[:, None] * weights["output"]
    to_heed = np.einsum("tbh,bh->tb", read, pooled)
    to_heed = heed * (to_heed - np.einsum("tb,tb->b", heed, to_heed))
    to_read = heed[..., None] * pooled + to_heed[..., None] * weights["attention"]
    to_states = np.stack([to_read[..., :STATE], to_read[::-1, :, STATE:]])

    slopes = {k: np.zeros_like(weights[k]) for k in ("input", "state", "gates")}
    slopes |= {"attention": np.einsum("tb,tbh->h", to_heed, read), "output": error @ seen["pooled"], "constant": error.sum(keepdims=True)}
    to_x, carried = np.empty_like(x), np.zeros_like(to_states[:, 0])
    for t in reversed(range(x.shape[1])):
        state, update, reset, new, kept = seen["steps"][t]
        total = carried + to_states[:, t]
        changed = np.where(there[:, t], total, 0)
        to_new = changed * (1 - update) * (1 - new * new)
        to_update = changed * (state - new) * update * (1 - update)
        to_reset = to_new * kept * reset * (1 - reset)
        to_given = np.concatenate([to_update, to_reset, to_new], axis=2)
        to_kept = np.concatenate([to_update, to_reset, to_new * reset], axis=2)
        slopes["input"] += x[:, t].transpose(0, 2, 1) @ to_given
        slopes["state"] += state.transpose(0, 2, 1) @ to_kept
        slopes["gates"] += to_given.sum(axis=1, keepdims=True)
        to_x[:, t] = to_given @ weights["input"].transpose(0, 2, 1)
        carried = total - changed + changed * update + to_kept @ weights["state"].transpose(0, 2, 1)
    return slopes, to_x[0] + to_x[1, ::-1]


def _places(first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places of windows, words by windows, and which of them exist."""
    step = np.arange(length.max())[:, None]
    return first + np.minimum(step, length - 1), step < length


def score_windows(weights: Weights, words: Words) -> np.ndarray:
    """Logits of all windows."""
    text, first, length = words.windows()
    if not len(text):
        return np.zeros(0)
    blocks = [np.arange(a, min(a + WORD_BLOCK, len(words.words))) for a in range(0, len(words.words), WORD_BLOCK)]
    embedded = np.concatenate([words.embed(weights, at) for at in blocks])
    logits = np.empty(len(text))
    for a in range(0, len(text), WINDOW_BLOCK):
        places, present = _places(first[a : a + WINDOW_BLOCK], length[a : a + WINDOW_BLOCK])
        logits[a : a + WINDOW_BLOCK] = forward(weights, embedded[places], present)[0]
    return logits


def worst_windows(weights: Weights, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and number of words of each text's worst window."""
    text, first, length = words.windows()
    order = np.lexsort([-score_windows(weights, words), text])
    worst = order[np.diff(text[order], prepend=-1) > 0]
    return text[worst], first[worst], length[worst]


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row of ``table``, value by value: NumPy is much slower on whole rows."""
    width = table.shape[1]
    np.add.at(table.reshape(-1), (rows[:, None] * width + np.arange(width)).ravel(), values.astype(table.dtype).ravel())


def train(texts: list[str], toxic: np.ndarray) -> Weights:
    """Fit the network to texts and their labels, 1 for toxic, by Adam steps."""
    random, weights, words = np.random.default_rng(SEED), new_weights(), Words(texts)
    found = np.unique(np.repeat(np.arange(len(texts)), words.counts) * WORD_BUCKETS + words.words) % WORD_BUCKETS
    common = np.bincount(found, minlength=WORD_BUCKETS) >= LEAST_TEXTS
    weights["words"] *= common[:, None]
    # only common words have embeddings of their own, so steps leave the rest of the large table alone
    own, row_of = np.flatnonzero(common), np.cumsum(common) - 1
    learned = weights | {"words": weights["words"][own]}
    mean, spread = ({k: np.zeros_like(w) for k, w in learned.items()} for _ in range(2))
    done = 0
    for part in range(ROUNDS):
        text, first, length = words.windows() if part < EARLY_ROUNDS else worst_windows(weights, words)
        _, label, rows = np.unique(toxic[text], return_inverse=True, return_counts=True)
        for _ in range(STEPS if len(text) else 0):
            chosen = random.choice(len(text), BATCH, p=1 / rows[label] / len(rows))
            places, present = _places(first[chosen], length[chosen])
            at = places.ravel()
            logits, seen = forward(weights, words.embed(weights, at).reshape(*places.shape, -1), present)
            slopes, to_inputs = backward(weights, seen, ((_sigmoid(logits) - toxic[text[chosen]]) / len(chosen)).astype(np.float32))
            to_inputs = to_inputs.reshape(len(at), -1)
            grams, _, lengths = words.grams_of(at)
            slopes["words"], slopes["letters"] = np.zeros_like(learned["words"]), np.zeros_like(weights["letters"])
            known = common[words.words[at]]
            _add_rows(slopes["words"], row_of[words.words[at][known]], to_inputs[known, :EMBEDDING])
            _add_rows(slopes["letters"], grams, np.repeat(to_inputs[:, EMBEDDING:] / lengths[:, None], lengths, axis=0))
            done += 1
            rate = RATE * (1 - done / (ROUNDS * STEPS + 1))
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                spread[k] += 0.01 * (slope * slope - spread[k])
                learned[k] -= rate * (mean[k] / (1 - 0.9**done) / (np.sqrt(spread[k] / (1 - 0.99**done)) + 1e-6) + DECAY * learned[k])
            weights["words"][own] = learned["words"]
    return weights


def excerpts(longest: int) -> Column:
    """``text``, or of a text of over ``longest`` characters as many from pieces spread evenly over it."""
    pieces = max(longest // PIECE, 1)
    step = F.length("text") / pieces
    cut = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.substring("text", (i * step).cast("int") + 1, F.lit(PIECE)))
    return F.when(F.length("text") <= longest, F.col("text")).otherwise(F.array_join(cut, " "))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 1500, longest: int = 20_000) -> Weights | None:
    """Train on at most ``rows`` documents of each label, on excerpts of those of over ``longest`` characters.

    Returns None if no document has a label; every text then scores 0.
    """
    sample = labelled_sample(docs, labels, label, rows, per_label=True).withColumn("text", excerpts(longest)).orderBy("doc_id").toPandas()
    return train(sample["text"].tolist(), sample[label].to_numpy(np.float32)) if len(sample) else None


def _score(payload: bytes):
    weights = pickle.loads(payload)

    def columns(texts: list[str | None]):
        scores = np.zeros(len(texts))
        if weights:
            words = Words(texts)
            np.maximum.at(scores, words.windows()[0], _sigmoid(score_windows(weights, words)))
        return [scores]

    return columns


def score_toxicity(docs: DataFrame, weights: Weights | None, threshold: float = 0.3) -> DataFrame:
    """One row per document: ``score`` between 0 and 1, and ``predicted``, 1 from the threshold on.

    Every window of every text is scored. A text that is null or has no letter scores 0.
    """
    return map_texts(docs, _score, pickle.dumps(weights), {"score": pa.float64()}).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
