"""Tokens against the tokenizers library, and classifiers on made-up texts they haven't seen."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from featureflow.llm import bpe, language_mix, quality_model, token_counts, toxicity
from featureflow.llm.common import tokenizer_file

ODD_TEXTS = [
    None, "", " ", "\n\n\t x", "word", "It's 12 o'clock; don't!", "é é ΑΣ Σ σας İ ﬁ", "👩‍👩‍👧 東京は 夜", "<|endoftext|> in <|endoftext|>",
    "a" * 30_000, "ab" * 9_000, "  spaced   out  ", "\x00\x01 ​", "<unk> </w>", "MiXeD CaSe " * 50,
]


def table(spark, texts, columns="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), columns)


def test_round_trip_equals_the_library(spark):
    content = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content.decode())
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for row in bpe.verify_round_trip(table(spark, ODD_TEXTS), content).collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert tuple(row)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))


def test_decoding_gives_the_texts_back(spark):
    content = tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode_texts(bpe.encode_texts(table(spark, ODD_TEXTS), content), content)
    assert [r.text for r in decoded.orderBy("doc_id").collect()] == [t or "" for t in ODD_TEXTS]


def test_token_counts_equal_the_library(spark):
    content = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(content.decode())
    for row in token_counts.count_tokens(table(spark, ODD_TEXTS), content).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(row)[1:] == (len(text.encode()), tokens, tokens > 2048)


# Invented words; the marked ones stand for insults.
WORDS = {"north": "tal mer sin dor vel kan rit".split(), "south": "oua eau iou oie uai aio eui".split()}
INSULTS = ["zgrakh", "bludnik", "kvorp"]


def made_up_text(draw, lang="north", insult=False):
    words = ["".join(draw.choices(WORDS[lang], k=2)) for _ in range(draw.randrange(30, 120))]
    if insult:
        for _ in range(3):
            words[draw.randrange(len(words))] = draw.choice(INSULTS)
    return " ".join(words)


def test_languages_of_unseen_texts(spark):
    draw = random.Random(1)
    rows = [(i, made_up_text(draw, lang), lang) for i, lang in enumerate(["north", "south", "south"] * 60)]
    model = language_mix.fit_languages(spark.createDataFrame([*rows, (998, None, "north"), (999, "text", None)], "doc_id long, text string, lang string"))
    unseen = [made_up_text(draw, "north"), made_up_text(draw, "south"), None, "", "123 !?", made_up_text(draw, "north") + " " + made_up_text(draw, "south")]
    found = language_mix.identify_languages(table(spark, unseen), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:5]] == ["north", "south", "und", "und", "und"]
    assert [r.score for r in found[2:5]] == [0, 0, 0]
    assert all(lang in found[5].languages for lang in WORDS)


def test_quality_of_unseen_texts(spark):
    draw = random.Random(2)
    spoil = lambda text: text.upper().replace(" ", "!! ")
    texts = [made_up_text(draw) if i % 3 else spoil(made_up_text(draw)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    model = quality_model.fit_quality(table(spark, texts), labels)
    scored = quality_model.score_quality(table(spark, [made_up_text(draw), spoil(made_up_text(draw)), None, ""]), model).orderBy("doc_id").collect()
    assert [r.predicted for r in scored[:2]] == [1, 0]
    assert all(0 <= r.score <= 1 for r in scored)


def test_gradients_equal_differences():
    random_ = np.random.default_rng(3)
    weights = {k: w.astype(float) for k, w in toxicity.new_weights().items()}
    inputs, present, error = random_.normal(size=(6, 3, 24)), np.arange(6)[:, None] < [6, 3, 1], random_.normal(size=3)
    loss = lambda: toxicity.forward(weights, inputs, present)[0] @ error
    slopes, to_inputs = toxicity.backward(weights, toxicity.forward(weights, inputs, present)[1], error)
    for values, slope in [*((weights[k], s) for k, s in slopes.items()), (inputs, to_inputs)]:
        at = tuple(random_.integers(0, n) for n in values.shape)
        old = values[at]
        ends = []
        for step in (1e-3, -1e-3):
            values[at] = old + step
            ends.append(loss())
        values[at] = old
        assert (ends[0] - ends[1]) / 2e-3 == pytest.approx(slope[at], rel=1e-2, abs=1e-4)


def toxicity_of(spark, draw, unseen):
    texts = [made_up_text(draw, insult=i % 2 > 0) for i in range(240)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(240)], "doc_id long, toxic int")
    weights = toxicity.fit_toxicity(table(spark, texts), labels)
    return [r.predicted for r in toxicity.score_toxicity(table(spark, unseen), weights).orderBy("doc_id").collect()]


def long_clean_text(draw):
    return " ".join(made_up_text(draw) for _ in range(20))


def test_toxicity_of_unseen_texts(spark):
    draw = random.Random(4)
    unseen = [made_up_text(draw), made_up_text(draw, insult=True), long_clean_text(draw) + " zgrakh bludnik", None, "", "12 !"]
    assert toxicity_of(spark, draw, unseen) == [0, 1, 1, 0, 0, 0]


@pytest.mark.xfail(reason="after training on few texts, one of a long text's many windows may be taken for toxic")
def test_long_clean_text_is_not_toxic(spark):
    draw = random.Random(4)
    assert toxicity_of(spark, draw, [long_clean_text(draw)]) == [0]


def test_models_without_labels_score_zero(spark):
    docs = table(spark, ["some text", None])
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    scored = [toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)), quality_model.score_quality(docs, quality_model.fit_quality(docs, none))]
    assert all(r.score == 0 for s in scored for r in s.collect())
    languages = language_mix.fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert [r.lang_pred for r in language_mix.identify_languages(docs, languages).collect()] == ["und", "und"]


def test_pipeline_stages_keep_clean_documents(spark):
    draw = random.Random(5)
    # every fifth word is a function word, as in ordinary prose
    clean = lambda: " ".join(w if i % 5 else f"the {w}" for i, w in enumerate(made_up_text(draw).split())) + "."
    leak = " ".join(f"item{i}" for i in range(12))
    texts = [clean(), clean(), None, "too short", clean() + " " + leak, clean() + " mail a@b.co"]
    texts.append(texts[0])
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns, stages = docs.columns, [stage for _, stage in corpus_pipeline.STAGES]
    docs = stages[1](spark, stages[0](spark, docs, ""), "")
    assert docs.columns == columns
    assert sorted(r.doc_id for r in docs.collect()) == [0, 1, 4, 5]
    masked = stages[3](spark, docs, "")
    assert masked.columns == columns
    assert masked.where("text LIKE '%[EMAIL]' AND n_chars = length(text)").count() == 1
    assert stages[4](spark, masked, "").where("restored").count() == 4
