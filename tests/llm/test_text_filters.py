"""Quality rules, near-duplicates, benchmark search and personal data against plain Python."""

import random
import re
from collections import Counter

import pytest
import xxhash

from featureflow.llm.decontamination import drop_contaminated, find_contained_items, unsearchable_items
from featureflow.llm.personal_data import detect_personal_data, find_spans, mask, mask_personal_data
from featureflow.llm.quality_rules import judge_quality, keep_good_texts
from featureflow.llm.simhash import covering_masks, group_near_duplicates, keep_one_per_group

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "Ünï cödé 東京 words", "a\n\na\na b\n a\n", "x " * 3000, "w" * 50_000, "##| <$> %&* |||"]


def made_up_texts(seed, n=120):
    draw = random.Random(seed)
    words = "the of and a house River, stone. Light! und der la que #tag 12 ｗide".split()
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 90))).replace(". ", ".\n") for _ in range(n)]
    return ODD_TEXTS + texts + [t + " end" for t in texts[:20]] + texts[:10]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", 3) for i, t in enumerate(texts)], "doc_id long, text string, kept string, n_words int")


def quality_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(lines.values()) - len(lines), len(repeated), failed


def test_quality_counts_equal_plain_python(spark):
    texts = made_up_texts(1)
    judged = judge_quality(table(spark, texts)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert len(judged) == len(texts)
    for row in judged:
        assert tuple(row)[1:7] == quality_counts(texts[row.doc_id])
        assert not (row.base_failed and row.kept)
    assert any(r.kept for r in judged)


def test_quality_filter_keeps_the_table_as_it_was(spark):
    docs = table(spark, made_up_texts(2))
    kept = {r.doc_id for r in judge_quality(docs).collect() if r.kept}
    good = keep_good_texts(docs)
    assert good.columns == docs.columns
    assert {r.doc_id for r in good.collect()} == kept


def fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(words)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_groups_equal_all_pairs(spark, radius):
    base = " ".join(f"w{i}" for i in range(400))
    texts = made_up_texts(3, 40) + [base.replace(f"w{i}", "changed") for i in range(0, 400, 9)]
    prints = list(map(fingerprint, texts))
    rows = sorted(group_near_duplicates(table(spark, texts), max_bits=radius).collect())
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in rows] == components(prints, radius)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_misses_any_few_bits(radius):
    draw, masks = random.Random(4), covering_masks(radius)
    for _ in range(5000):
        bits = sum(1 << b for b in draw.sample(range(64), radius))
        assert any(not m & bits for m in masks)


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, ["some text of five words"] * 5 + ["a wholly different line of text here"] + [None, ""])
    kept = keep_one_per_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 5, 6]
    assert kept.columns == docs.columns


def test_contained_items_equal_plain_python(spark):
    draw = random.Random(5)
    word = lambda: draw.choice("ab cd ef gh été 12 ij kl".split()) + str(draw.randrange(60))
    items = [" ".join(word() for _ in range(n)) for n in (5, 6, 9, 17, 33, 80) for _ in range(3)] + [None, "", "too short item"]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        item = (draw.choice(items[:18])).split()
        for _ in range(draw.randrange(4)):
            item[draw.randrange(len(item))] = word()
        texts.append(" ".join([*(word() for _ in range(draw.randrange(200))), *item, *(word() for _ in range(9))]).upper())
    shingles = lambda t: {tuple(w[i : i + 5]) for w in [re.findall(r"[^\W_]+", (t or "").lower())] for i in range(len(w) - 4)}
    expected = {
        (d, i): len(s & shingles(t)) / len(s)
        for i, s in enumerate(map(shingles, items)) if s
        for d, t in enumerate(texts) if len(s & shingles(t)) / len(s) >= 0.8
    }
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    docs = table(spark, texts)
    found = {(r.doc_id, r.item_id): r.containment for r in find_contained_items(docs, benchmark).collect()}
    assert found == pytest.approx(expected)
    assert 0 < len({d for d, _ in expected}) < len(texts)
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == set(range(len(texts))) - {d for d, _ in expected}


# Addresses and numbers are made up for the test.
@pytest.mark.parametrize("text, kinds", [
    ("write to jane.doe@example.org today", ["email"]),
    ("from 192.168.0.300 and 10.0.0.1", ["ip"]),
    ("paid with 4111 1111 1111 1111", ["card"]),
    ("paid with 4111 1111 1111 1112", []),
    ("call +44 20 7946 0958", ["phone"]),
    ("iban GB82 WEST 1234 5698 7654 32", ["iban"]),
    ("iban GB83 WEST 1234 5698 7654 32", []),
    ("", []),
    (None, []),
])
def test_personal_data_is_found(text, kinds):
    assert [s.kind for s in find_spans(text)] == kinds


# Account numbers are the usual printed examples, not real accounts.
@pytest.mark.parametrize("account", [
    "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201",
    "SE45 5000 0000 0583 9825 7466", "PL61 1090 1014 0000 0712 1981 2874", "ES9121000418450200051332",
    "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
])
@pytest.mark.parametrize("before, after", [
    ("IBAN ", " BIC of the bank"), ("IBAN ", " CODE ABCD 12"), ("ref DE12 3456 7890 ", "."), ("", " DE89 3704 0044 0532 0130 00"), ("", ""),
])
def test_account_numbers_end_before_the_next_word(account, before, after):
    found = [s for s in find_spans(before + account + after) if s.kind == "iban"]
    assert (found[0].start, found[0].end) == (len(before), len(before + account))
    assert mask(before + account + after) == f"{before}[IBAN]{after.replace('DE89 3704 0044 0532 0130 00', '[IBAN]')}"


def test_spans_are_counted_and_masked(spark):
    texts = ["übel: a@b.co, 10.0.0.1", None, "", "1" * 20_000, "nothing here"]
    rows = sorted(detect_personal_data(table(spark, texts)).collect())
    assert rows[0].spans == "email:6:12,ip:14:22"
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(1, 1, 0, 0)] + [(0, 0, 0, 0)] * 4
    masked = mask_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["übel: [EMAIL], [IP]", *texts[1:]]
    assert mask(masked[0].text) == masked[0].text


def test_empty_tables_give_empty_results(spark):
    docs, items = table(spark, []), spark.createDataFrame([], "item_id long, text string")
    for result in (judge_quality(docs), group_near_duplicates(docs), find_contained_items(docs, items), detect_personal_data(docs)):
        assert result.count() == 0
    assert drop_contaminated(table(spark, ["a text"]), items).count() == 1


def test_quality_filter_leaves_clashing_columns_alone(spark):
    good = "The house by the river is old and it was built of stone for a miller."
    docs = spark.createDataFrame([(1, good, 77, 5, "mine", None), (2, "bad", 1, 2, "x", "en")], "doc_id long, text string, n_words int, n_lines int, _words string, kept string")
    assert [tuple(r) for r in keep_good_texts(docs).collect()] == [(1, good, 77, 5, "mine", None)]
    judged = judge_quality(docs).where("doc_id = 1").first()
    assert (judged.n_words, judged._words, judged.kept) == (16, "mine", True)


def test_prose_in_further_languages_is_kept(spark):
    polish = "Stary dom nad rzeką był zbudowany z kamienia i drewna, a w jego ogrodzie rosły jabłonie, które nie owocowały od lat."
    finnish = "Vanha talo joen rannalla rakennettiin kivestä, mutta puutarhassa kasvavat omenapuut eivät tuottaneet hedelmiä vuosikausiin ollenkaan."
    docs = spark.createDataFrame([(1, polish, None), (2, finnish, "fi"), (3, "lorem " * 3 + finnish.replace("a", "x"), "en")], "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_good_texts(docs).collect()} >= {1, 2}


def test_no_group_is_lost_when_ids_repeat(spark):
    a, b = "a text about one thing and no other", "something else entirely is written in this one"
    rows = [(3, a, "x"), (5, b, "x"), (5, a, "x"), (7, b, "x"), (3, a, "x"), (None, a, "x"), (None, a, "x")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, version string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(3, a, "x"), (5, b, "x"), (None, a, "x"), (None, a, "x")], key=repr)


def test_short_benchmark_items_are_reported(spark):
    items = spark.createDataFrame([(1, "only four words here"), (2, None), (3, "this one has five words")], "item_id long, text string")
    assert sorted(r.item_id for r in unsearchable_items(items).collect()) == [1, 2]
