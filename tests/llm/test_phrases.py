"""Collocations against a plain count of every phrase."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starloom.llm import collocations

WORDS = "amber birch cedar delta ember fjord grove haven".split()
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def _pieces(text):
    for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
        yield re.findall("[^ \t]+", piece)


def brute_force(rows, least, per_language=2000):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for words in _pieces(text):
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    count[lang, tuple(words[i:i + size])] += 1
    found = {k: n for k, n in count.items() if n >= least and len(k[1]) > 1}
    covered = set()
    for (lang, longer), n in found.items():
        for size in range(2, len(longer)):
            for i in range(len(longer) - size + 1):
                if 100 * n >= 80 * count[lang, longer[i:i + size]]:
                    covered.add((lang, longer[i:i + size]))
    out = {}
    for (lang, words), a in found.items():
        if (lang, words) not in covered:
            score, k = min((2_000_000 * a // (count[lang, words[:k]] + count[lang, words[k:]]), k)
                           for k in range(1, len(words)))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), count[lang, words[:k]],
                                             count[lang, words[k:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for lang, rows in out.items()
            for i, (score, a, p, left, right) in enumerate(sorted(rows)[:per_language])}


def _got(spark, rows, least, **options):
    df = spark.createDataFrame([(lang, text, "x", 1, "y") for lang, text in rows],
                               "lang string, text string, phrase string, n long, pair string")
    return [tuple(r) for r in collocations.collocations(df, least, **options).collect()]


def _rows():
    rng = np.random.default_rng(4)
    marks = [" ", " ", " ", "  ", "\t", ". ", "\n", ",", " é "]
    rows = [(["en", "de", None, ""][i % 4], "".join(w + marks[rng.integers(len(marks))]
                                                   for w in rng.choice(WORDS, 40, p=[.3, .2, .1, .1, .1, .1, .05, .05])))
            for i in range(60)]
    rows += [("en", "Haven GROVE fjord ember")] * 30 + [("en", None), ("en", ""), ("de", " .,\n\t"), ("de", "one")]
    return rows


def test_phrases_match_brute_force(spark):
    rows = _rows()
    got = _got(spark, rows, 5)
    assert len(got) == len(set(got)) > 100 and set(got) == brute_force(rows, 5)
    assert set(_got(spark, rows, 5, per_language=7)) == brute_force(rows, 5, 7)


def test_windows_of_common_pairs_are_spread_and_counted_whole(spark):
    rows = [("en", f"amber birch {w} {v}") for w in WORDS for v in WORDS] * 3
    df = spark.createDataFrame(rows, "lang string, text string")
    assert "amber birch" in collocations._common_pairs(df)
    assert set(_got(spark, rows, 3)) == brute_force(rows, 3)


def test_long_texts_are_read_whole(monkeypatch):
    monkeypatch.setattr(collocations, "PIECE", 64)
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS, 200)), "x" * 500 + " a b. c " + "y" * 300 + " d e f g", "a b c", None, "", "z" * 999,
             "." * 200 + "a b", "é, " * 90 + " " * 150 + "h i"]
    got = Counter(w for found in collocations.text_windows(pa.array(texts)) for w in found.to_pylist())
    assert got == Counter(" ".join(words[i:i + 4]) for t in texts for words in _pieces(t) for i in range(len(words)))


def test_no_texts_and_no_frequent_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).count() == 0
    assert collocations.collocations(empty.unionByName(spark.range(9).select(
        F.lit("en").alias("lang"), F.lit("one two").alias("text")))).count() == 0


def test_windows_are_counted_in_three_passes(spark):
    df = spark.createDataFrame([("en", "a b c d")], "lang string, text string")
    plan = collocations.phrase_counts(df)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("MapInArrow") == 3


def test_windows_are_grouped_without_a_copy_of_their_first_words(spark):
    df = spark.createDataFrame([("en", "a b c d")], "lang string, text string")
    plan = collocations.phrase_counts(df)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("(keys=[place#") == 6 and "pair#" not in plan


def test_a_task_hands_on_each_window_once_with_equal_beginnings_together():
    batches = [pa.record_batch({"lang": ["en", "de", "en"], "text": texts})
               for texts in (["amber birch cedar", "amber", "delta"], ["birch cedar", "amber", "amber birch cedar é"])]
    rows = [tuple(r.values()) for batch in collocations._count_windows(iter(batches)) for r in batch.to_pylist()]
    assert sorted(rows) == [("de", "amber", 2), ("en", "amber birch cedar", 1), ("en", "amber birch cedar é", 1),
                            ("en", "birch cedar", 2), ("en", "birch cedar é", 1), ("en", "cedar", 2),
                            ("en", "cedar é", 1), ("en", "delta", 1), ("en", "é", 1)]
    starts = [phrase.encode()[:8] for lang, phrase, _ in rows if lang == "en" and len(phrase.encode()) >= 8]
    assert starts == sorted(starts)
