"""Passage removal against a brute-force search over all windows."""

import random

from pyspark.sql import functions as F

from featureflow.llm import common, repeated_passages
from featureflow.llm.common import sent_if_small
from featureflow.llm.repeated_passages import WINDOW, find_repeats, remove_repeats, split_texts, stretches


def brute_force(rows):
    """Kept words by row, from every window of every text."""
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - WINDOW + 1 if i is not None else 0):
            window = tuple(w[k : k + WINDOW])
            first[window] = min(i, first.get(window, i))
    result = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - WINDOW + 1 if i is not None else 0) if first[tuple(w[k : k + WINDOW])] < i for j in range(WINDOW)}
        result.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(result, key=repr)


def made_up_rows(seed):
    draw = random.Random(seed)
    word = lambda: draw.choice("le ah no übel 東京 vi x, y. zz".split()) + str(draw.randrange(40))
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 60, 400)]
    rows = [(None, " ".join(passages[3])), (900, None), (901, ""), (902, " \n\t "), (903, "a " * 700), (904, "a " * 40), (905, "a " * 13)]
    for i in range(150):
        parts = [[word() for _ in range(draw.randrange(30))], draw.choice(passages), [word() for _ in range(draw.randrange(3))], draw.choice(passages)]
        rows.append((i, draw.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    return [*rows, rows[9], (5, "another text under an id in use " * 4), *((1000 + i, rows[30][1]) for i in range(40))]


def removed(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, bucket string")
    return sorted((tuple(r) for r in remove_repeats(docs).collect()), key=repr)


def test_equals_brute_force(spark):
    rows = made_up_rows(1)
    assert removed(spark, rows) == brute_force(rows)


def test_split_buckets_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", 2)
    rows = made_up_rows(2)
    assert removed(spark, rows) == brute_force(rows)


def test_texts_without_a_repeat_stay_where_they_are(spark, monkeypatch):
    """Without a broadcast, results are the same and only texts with a passage to remove are joined."""
    monkeypatch.setattr(common, "BROADCAST_BYTES", -1)
    rows = made_up_rows(3)
    assert removed(spark, rows) == brute_force(rows)
    texts = spark.createDataFrame(rows, "doc_id long, text string").withColumn("version", F.xxhash64("text"))
    repeats = find_repeats(texts)
    whole, others = split_texts(texts, repeats)
    assert whole.count() + others.count() == len(rows) and repeats.count() <= others.count() <= repeats.count() + 5
    assert whole.join(repeats, ["doc_id", "version"], "left_semi").isEmpty()


def test_empty_table(spark):
    assert removed(spark, []) == []


def test_only_small_tables_are_broadcast(spark):
    def is_sent(table):
        return "hint" in sent_if_small(table)._jdf.queryExecution().logical().toString().lower()

    arrays = spark.range(5000).selectExpr("id", "sequence(1, if(id = 7, null, 1000)) AS found")
    assert is_sent(arrays.limit(3000)) and not is_sent(arrays)
    assert is_sent(spark.range(0)) and not is_sent(spark.range(5000).selectExpr("repeat('x', 10000) AS text"))


def test_consecutive_repeated_windows_travel_as_one_stretch(spark):
    hits = [(0, 5), (1, 5), (2, 5), (3, 2), (6, 2), (7, 2)]
    rows = spark.createDataFrame([(hits,)], "hits array<struct<step int, first long>>")
    assert [tuple(s) for s in rows.select(stretches("hits")).first()[0]] == [(0, 2, 5), (3, 3, 2), (6, 7, 2)]
