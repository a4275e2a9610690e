"""The text models and the pipeline against short, slow versions of the same calculation."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from featureflow.llm import language_mix, quality_model, toxicity
from featureflow.llm.personal_data import detect_personal_data
from featureflow.llm.samples import labelled_sample


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def read_one_way(weights, way, words):
    """States of a gated recurrent unit after each word."""
    size, state, states = toxicity.STATE, np.zeros(toxicity.STATE), []
    for word in words:
        given, kept = word @ weights["input"][way] + weights["gates"][way, 0], state @ weights["state"][way]
        update, reset = sigmoid(given[:size] + kept[:size]), sigmoid((given + kept)[size : 2 * size])
        new = np.tanh(given[2 * size :] + reset * kept[2 * size :])
        state = update * state + (1 - update) * new
        states.append(state)
    return states


def test_network_equals_word_by_word_reading():
    draw = np.random.default_rng(1)
    weights = {k: draw.normal(scale=0.4, size=w.shape) for k, w in toxicity.new_weights().items() if k not in ("words", "letters")}
    lengths = [7, 4, 1]
    inputs = draw.normal(size=(7, 3, 2 * toxicity.EMBEDDING))
    logits, _ = toxicity.forward(weights, inputs, np.arange(7)[:, None] < lengths)
    for window, n in enumerate(lengths):
        words = inputs[:n, window]
        read = [np.concatenate(s) for s in zip(read_one_way(weights, 0, words), read_one_way(weights, 1, words[::-1])[::-1], strict=True)]
        heed = np.exp([r @ weights["attention"] for r in read])
        pooled = sum(h * r for h, r in zip(heed / heed.sum(), read, strict=True))
        assert logits[window] == pytest.approx(pooled @ weights["output"] + weights["constant"][0], rel=1e-4, abs=1e-5)


def passes_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, valid)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if valid(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_base_spans_equal_the_patterns(spark):
    draw = random.Random(2)
    # made-up fragments that often join to something like an address or a number
    parts = ["a.b", "@", "x-y.org", ".co", "10.0.0.1", "4111 1111 1111 1111", "+44 20 7946 0958", "0", "7-", "(1)", " ", " ", "é", "\n", "255", ".", "+1", "5500005555555559"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randrange(2, 25))) for _ in range(3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in detect_personal_data(docs).collect():
        spans = base_spans(texts[row.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[row.doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, *_ in spans) for kind in ("email", "ip", "card", "phone")]
        assert set(listed.split(",")) - {""} <= set(row.spans.split(","))


def test_quality_weights_solve_the_ridge_equations(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["one", "TWO!!", "three,", "4", "fünf\n"], k=draw.randrange(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t.count("!") > 9)) for i, t in enumerate(texts)], "doc_id long, quality int")
    weights, _, _ = quality_model.fit_quality(docs, labels)
    fitted = labelled_sample(docs, labels, "quality", 20_000).where(F.pmod(F.xxhash64(F.lit(quality_model.SEED), "doc_id"), F.lit(4)) != 0).collect()
    x = quality_model.kernel_features(np.array([quality_model.text_statistics(r.text) for r in fitted]))
    y = np.array([r.quality for r in fitted], float)
    # the same minimum as least squares on the rows and one more for each weight
    rows = np.vstack([x, np.sqrt(quality_model.RIDGE) * np.eye(x.shape[1])])
    expected = np.linalg.lstsq(rows, np.concatenate([y, np.zeros(x.shape[1])]), rcond=None)[0]
    np.testing.assert_allclose(x @ weights, x @ expected, atol=1e-6)


def test_mixture_equals_plain_expectation_maximisation():
    draw = np.random.default_rng(4)
    counts, languages = np.array([5, 1, 12]), 3
    likelihood = draw.random((counts.sum(), languages)).astype(np.float32)
    allowed = np.array([[1, 1, 1], [1, 0, 1], [0, 1, 1]], np.float32)
    starts = np.cumsum(counts) - counts
    shares, fits = language_mix._mix(likelihood, starts, counts, allowed)
    for doc, (start, n) in enumerate(zip(starts, counts, strict=True)):
        share = [a / allowed[doc].sum() for a in allowed[doc]]
        for _ in range(language_mix.STEPS):
            given = [[s * p for s, p in zip(share, word, strict=True)] for word in likelihood[start : start + n].tolist()]
            share = [sum(word[k] / sum(word) for word in given) / n for k in range(languages)]
        np.testing.assert_allclose(shares[doc], share, rtol=1e-3, atol=1e-5)
        fit = sum(np.log(sum(s * p for s, p in zip(share, word, strict=True))) for word in likelihood[start : start + n].tolist())
        assert fits[doc] == pytest.approx(fit, rel=1e-4)


def test_whole_pipeline(spark, scratch):
    """Each stage drops or changes the one document made for it; what is left comes out as tokens."""
    draw = random.Random(5)
    words = "river stone miller house garden apple winter letter window bridge market summer candle".split()
    prose = lambda: " ".join(w if i % 4 else f"the {w}" for i, w in enumerate(draw.choices(words, k=60)))
    item = "which of these seven bridges did the old baker never cross on foot"
    texts = {1: prose(), 2: None, 3: "too short", 4: prose() + " " + item, 5: prose() + " write to jane.doe@example.org"}  # a made-up address
    texts[6] = texts[1]
    rows = [(i, t, None, "web", len(t or "")) for i, t in texts.items()]
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    for folder, docs in ((f"{scratch}/some", empty.union(spark.createDataFrame(rows, empty.schema))), (f"{scratch}/none", empty)):
        docs.write.parquet(f"{folder}/documents.parquet")
        benchmark.write.parquet(f"{folder}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, f"{scratch}/some").collect()}
    assert sorted(found) == [1, 5] and all(r.restored for r in found.values())
    from tokenizers import Tokenizer

    from featureflow.llm.common import tokenizer_file

    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    for doc_id, text in ((1, texts[1]), (5, texts[5].replace("jane.doe@example.org", "[EMAIL]"))):
        ids = next(v for v in found[doc_id].asDict().values() if isinstance(v, list))
        assert ids == library.encode(text, add_special_tokens=False).ids
    assert corpus_pipeline.run(spark, f"{scratch}/none").collect() == []
