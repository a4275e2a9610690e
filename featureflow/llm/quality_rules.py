"""Rule-based quality filter: a table of thresholds compiled into column expressions.

Each rule bounds one measured ratio of a text. The measures and the rules are built-in
expressions of one projection chain, so the filter runs inside the scan's stage, without
a shuffle and without Python on the workers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.llm.common import WORD_PATTERN

#: Words of a repeated passage.
WINDOW = 5

#: Frequent function words by language.
STOP_WORDS = {
    "en": "a and are as at be by for from he in is it of on or that the this to was with",
    "de": "als auf aus das dem den der des die ein eine im in ist mit nicht sich und von zu",
    "fr": "au dans de des du elle en est et il la le les ou par pas pour que qui se sur un une",
    "es": "al con de del el en es la las los no para por que se su un una y",
    "it": "al che con da dei del della di e gli il in la le non per si sono un una",
    "pt": "ao as com da de do e em foi na no não o os para que se um uma",
    "nl": "aan dat de een en het in is met niet op van voor was zijn",
    "pl": "a był do i jak jest na nie od po się to w z za że",
    "ru": "а был в для и из как на не но о он от по с то что это",
}

#: What is counted in each text.
COUNTS = ["n_shouts", "n_symbols", "n_words", "word_chars", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words"]

#: measure, least value, greatest value (None: no bound). A text is kept if every measure
#: lies within its bounds.
THRESHOLDS = [
    ("chars_per_word", 1.5, 25.0),
    ("symbols_per_word", None, 0.3),
    ("shouting_per_word", None, 0.3),
    ("stop_word_ratio", 0.03, None),
    ("duplicate_line_ratio", None, 0.5),
]


def _repeat_words(grams: Column, ordered: Column, starts: Column) -> dict[str, Column]:
    """Steps that count the words inside windows found at least twice in the text.

    Windows are compared by 64-bit hashes. The hashes are sorted with their positions only
    for texts that have an equal pair; each repeated window then adds the words up to the
    next repeated window's start, at most its own length.
    """
    numbered = F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at")))
    same = lambda s, i: F.coalesce(F.get(ordered, i)["gram"] == s["gram"], F.lit(False))
    return {
        "ordered": F.when(F.size(F.array_distinct(grams)) < F.size(grams), F.sort_array(numbered)),
        "starts": F.sort_array(F.transform(F.filter(ordered, lambda s, i: same(s, i - 1) | same(s, i + 1)), lambda s: s["at"])),
        "n_repeat_words": F.coalesce(
            F.aggregate(
                F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
            F.lit(0).cast("long"),
        ),
    }


def _measured(docs: DataFrame) -> DataFrame:
    """The counts of ``measure_texts`` beside ``row``, a struct of each document's own columns.

    Packed like this, no column of the documents can clash with a count.
    """
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    known = F.col("lang").isNull() | F.col("lang").isin(*STOP_WORDS) if "lang" in docs.columns else F.lit(True)
    text = F.coalesce(F.col("text"), F.lit(""))
    words, lines, size = F.col("words"), F.col("lines"), F.col("n_words").cast("int")
    gram = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))
    count = lambda c: c.cast("long")
    stop_words = sorted({w for group in STOP_WORDS.values() for w in group.split()})
    measured = docs.select(own.alias("row"), known.alias("known_language"), F.col("text")).withColumns({
        "words": F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})")),
        "lines": F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\f\r"))) > 0),
        "marks": F.regexp_replace(text, r"[^#*$%&|<>!]+", ""),
    }).withColumns({
        "n_shouts": count(F.length("marks") - F.length(F.replace(F.col("marks"), F.lit("!"), F.lit("")))),
        "n_symbols": count(F.length(F.replace(F.col("marks"), F.lit("!"), F.lit("")))),
        "n_words": count(F.size(words)),
        "word_chars": count(F.length(F.array_join(words, ""))),
        "n_lines": count(F.size(lines)),
        "n_dup_lines": count(F.size(lines) - F.size(F.array_distinct(lines))),
        "n_stop_words": count(F.size(F.filter(words, lambda w: F.lower(w).isin(*stop_words)))),
    }).withColumn("grams", F.when(size >= WINDOW, F.transform(F.sequence(F.lit(0), size - WINDOW), gram)))
    for name, step in _repeat_words(F.col("grams"), F.col("ordered"), F.col("starts")).items():
        measured = measured.withColumn(name, step)
    return measured.select("row", "known_language", *COUNTS)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Counts behind the rules, one row per document: every input column plus the counts.

    A null text counts as an empty one. The counts are n_words, word_chars (code points in
    words), n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in five-word windows found twice or more), n_lines, n_stop_words
    and n_shouts (exclamation marks). An input column with the name of a count is replaced.
    """
    return _beside_row(_measured(docs), docs, COUNTS)


def _beside_row(judged: DataFrame, docs: DataFrame, added: list[str]) -> DataFrame:
    """The documents' own columns, but for those named like one of ``added``, and then ``added``."""
    return judged.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in added), *added)


def within_thresholds(thresholds: list[tuple[str, float | None, float | None]] = THRESHOLDS) -> Column:
    """Compile a threshold table into one condition over the counts of ``_measured``."""
    per_word = lambda name: F.col(name) / F.greatest(F.col("n_words"), F.lit(1))
    measures = {
        "n_words": F.col("n_words"),
        "chars_per_word": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "shouting_per_word": per_word("n_shouts"),
        # one is added so that a short sentence without a function word isn't held against its text
        "stop_word_ratio": F.when(F.col("known_language"), (F.col("n_stop_words") + 1) / F.greatest(F.col("n_words"), F.lit(1))).otherwise(1.0),
        "repeat_ratio": per_word("n_repeat_words"),
        "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    bounds = [measures[name] >= low for name, low, _ in thresholds if low is not None]
    bounds += [measures[name] <= high for name, _, high in thresholds if high is not None]
    return reduce(Column.__and__, bounds, F.lit(True))


def _judged(docs: DataFrame, thresholds: list[tuple[str, float | None, float | None]]) -> DataFrame:
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return _measured(docs).withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & within_thresholds(thresholds))


def judge_quality(docs: DataFrame, thresholds: list[tuple[str, float | None, float | None]] = THRESHOLDS) -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under ten words and those with over a fifth of their
    words in repeated windows. ``kept`` also needs every threshold to hold. If the documents
    have a column ``lang``, texts in a language without a list of stop words are spared that
    rule. Repeated rows are judged one by one, and an empty table gives an empty result. Input
    columns with the name of a result column are replaced.
    """
    return _beside_row(_judged(docs, thresholds), docs, [*COUNTS, "base_failed", "kept"])


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, in their own columns and values."""
    # The optimizer moves a filter below the steps it depends on and writes them out at every
    # use. It leaves a filter in place whose column depends on where the row stands.
    verdict = F.when(F.monotonically_increasing_id() >= 0, F.col("kept"))
    return _judged(docs, THRESHOLDS).select("row", verdict.alias("kept")).where("kept").select("row.*")
