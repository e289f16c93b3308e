"""Collocations: phrases whose words occur together far more often than apart.

Every word opens one window: itself and up to three words after it in its piece
of text. Each task counts its windows and hands them on in order. As all phrases
that start with a window's first two words meet in one place, the counts of
phrases of two, three and four words all come from this single stream: a phrase
occurs as often as the windows that begin with it.

Frequent phrases are then cut in two at every place. One stream of cuts ordered
by first part and one ordered by second part are merged with the ordered counts,
which gives how often each part occurs. The same two orders give the count of a
phrase's most frequent longer phrase on either side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import bounded_sample, written

LONGEST = 4
LEAST = 30
PER_LANGUAGE = 2_000
#: A phrase goes if a longer one around it is at least this frequent, in percent.
COVERED = 80
#: Bytes of text split at a time, and bytes of windows counted before they are handed on.
PIECE, BLOCK = 1 << 19, 10 << 20
#: Texts read to find word pairs so common that their windows are spread over several tasks.
SAMPLE = 2_000

_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = _BLANK
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _gather(source: np.ndarray, start: np.ndarray, size: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The slices ``source[start:start + size]`` one after the other, copied about 1 MB at a time."""
    out = np.empty(at[-1], np.uint8)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(at, at[i] + PIECE, "right")) - 1)
        if j == i + 1:
            out[at[i]:at[j]] = source[start[i]:start[i] + size[i]]
        else:
            out[at[i]:at[j]] = source[np.repeat(start[i:j] - at[i:j], size[i:j]) + np.arange(at[i], at[j])]
        i = j
    return out


def _windows(data: np.ndarray, begins: np.ndarray, keep: int = 0) -> tuple[pa.Array, np.ndarray]:
    """Each word with up to three followers of its piece, joined by spaces, and where words start.

    ``begins`` marks bytes where a new text starts. The last ``keep`` words open no window.
    """
    kind = _KIND[data]
    solid = kind == 0
    fresh, last = solid.copy(), solid.copy()
    fresh[1:] &= ~solid[:-1] | begins[1:]
    last[:-1] &= ~solid[1:] | begins[1:]
    start = np.flatnonzero(fresh)
    size = np.flatnonzero(last) - start + 1
    piece = np.cumsum((kind == _BREAK) | begins)[start]
    n = len(start)
    packed = np.full(size.sum() + n, 32, np.uint8)
    packed[np.arange(len(packed) - n) + np.repeat(np.arange(n), size)] = _LOWER[data[solid]]
    place = np.cumsum(size + 1) - size - 1
    final = np.arange(n)
    for k in range(1, LONGEST):
        final[:-k] += piece[k:] == piece[:-k]
    opened = max(0, n - keep)
    final = final[:opened]
    size = place[final] + size[final] - place[:opened]
    at = np.r_[0, np.cumsum(size)]
    text = _gather(packed, place[:opened], size, at)
    return pa.LargeStringArray.from_buffers(opened, pa.py_buffer(at), pa.py_buffer(text)), start


def text_windows(texts: pa.Array) -> Iterator[pa.Array]:
    """The windows of whole texts; long texts are read piece by piece, short ones together."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + PIECE, "right")) - 1)
        lo, end, reach = int(at[row]), int(at[stop]), PIECE
        if end - lo <= PIECE:
            begins = np.zeros(end - lo + 1, bool)
            begins[at[row:stop] - lo] = True
            yield _windows(data[lo:end], begins[:-1])[0]
            lo = end
        while lo < end:
            hi = min(lo + reach, end)
            if hi < end:  # back to the last white space or mark, so that no word is cut
                gaps = np.flatnonzero(_KIND[data[lo:hi]])
                hi = lo + int(gaps[-1]) + 1 if len(gaps) else lo
            found, start = _windows(data[lo:hi], np.zeros(hi - lo, bool), 0 if hi == end else LONGEST - 1)
            if hi < end and len(start) < LONGEST:
                reach *= 2
                continue
            yield found
            # The last words open their windows with the next piece, which holds their followers.
            lo, reach = (end if hi == end else lo + int(start[1 - LONGEST])), PIECE
        row = stop


def _in_order(phrases: pa.Array) -> np.ndarray:
    """Positions that bring phrases with the same first eight bytes together, so that they take less room.

    Shorter phrases stand anywhere.
    """
    _, offsets, data = phrases.buffers()
    start = np.frombuffer(offsets, np.int64)[phrases.offset:phrases.offset + len(phrases)]
    data = np.r_[np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)]
    return np.argsort(np.lib.stride_tricks.sliding_window_view(data, 8)[start].view(">u8").ravel().astype(np.uint64))


def _counted(held: dict[str, list[pa.StructArray]]) -> Iterator[pa.RecordBatch]:
    for lang, counts in held.items():
        counts = pa.concat_arrays(counts)
        phrases = counts.field(0).dictionary_encode()
        n = np.zeros(len(phrases.dictionary), np.int64)
        np.add.at(n, phrases.indices.to_numpy(), counts.field(1).to_numpy())
        order = _in_order(phrases.dictionary)
        total = pa.table({"lang": pa.repeat(pa.scalar(lang, pa.large_string()), len(n)),
                          "phrase": phrases.dictionary.take(pa.array(order)), "n": n[order]})
        yield from total.to_batches(max_chunksize=20_000)
    held.clear()


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = {}, 0
    for batch in batches:
        for lang in batch["lang"].unique():
            for found in text_windows(batch.filter(pa.compute.equal(batch["lang"], lang))["text"]):
                counts = found.value_counts()
                held.setdefault(lang.as_py(), []).append(counts)
                size += counts.nbytes
                if size > BLOCK:
                    yield from _counted(held)
                    size = 0
    yield from _counted(held)


def window_counts(docs: DataFrame) -> DataFrame:
    """``lang, phrase, n``: how often each window occurs, added up within a task as far as memory allows."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return texts.where("text <> ''").mapInArrow(_count_windows, "lang string, phrase string, n long")


def _first(words: int) -> Column:
    return F.substring_index("phrase", " ", words)


def _common_pairs(docs: DataFrame) -> list[str]:
    """Word pairs that open more than 1 in 200 windows of a sample: 200 at most."""
    pairs = (window_counts(bounded_sample(docs, "text", SAMPLE)).groupBy(_first(2).alias("pair"))
             .agg(F.sum("n").alias("n")).withColumn("total", F.expr("sum(n) OVER ()")))
    return [r.pair for r in pairs.where("200 * n > total").select("pair").collect()]


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang, words, phrase, n`` of every phrase of up to four words that occurs ``least`` times.

    A row of 0 words holds how many words a language has in all.
    """
    common = _common_pairs(docs)
    # Windows of a very common pair are spread by their third word, and the pair is added up afterwards.
    spread = [F.when(_first(2).isin(common), F.pmod(F.xxhash64(_first(3)), F.lit(64))).otherwise(0)] if common else []
    # Every count below groups by this same short column, so that the windows are shuffled once for all.
    place = F.xxhash64("lang", _first(2), *spread)
    stream = window_counts(docs).repartition(place).select("lang", "phrase", "n", place.alias("place"))

    def starting(words: int) -> DataFrame:
        start = F.col("phrase") if words == LONGEST else _first(words)
        return (stream.groupBy("place", "lang", start.alias("start")).agg(F.sum("n").alias("n"))
                .select("lang", F.lit(words).alias("words"), F.col("start").alias("phrase"), "n"))

    def long_enough(words: int) -> Column:
        return F.length("phrase") - F.length(F.translate("phrase", " ", "")) == words - 1

    frequent = F.col("n") >= least
    counts = [starting(words).where(F.when(frequent, long_enough(words))) for words in (4, 3)]
    # Pairs are far fewer than windows, so single words and the total are added up from them.
    pair = (frequent | F.col("phrase").isin(common)) & long_enough(2)
    lengths = F.when(pair, F.expr("array(0, 1, 2)")).otherwise(F.expr("array(0, 1)"))
    counts.append(starting(2).withColumn("words", F.explode(lengths))
                  .groupBy("lang", "words", F.expr("substring_index(phrase, ' ', words)").alias("phrase"))
                  .agg(F.sum("n").alias("n")).where(frequent | (F.col("words") == 0)))
    return reduce(DataFrame.unionByName, counts)


def collocations(docs: DataFrame, least: int = LEAST, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut, ``n`` all words of the language, and
    ``score`` is ``2000000 * a / (l + r)`` rounded down. ``docs`` has ``lang`` (NULL reads as ``und``) and ``text``.
    NULL and empty texts count nothing, repeated rows count as often as they occur, and a table without
    frequent phrases gives no rows. Equal scores are ranked by ``a``, then by phrase.
    """
    counts = written(phrase_counts(docs, least), "phrase-counts")
    phrases = counts.where("words >= 2").withColumnRenamed("n", "a")
    known = counts.where("words >= 1").select("lang", "phrase", "n")
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)")))
    firsts = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    seconds = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    wide = F.lit(2_000_000).cast("decimal(7,0)") * F.col("a").cast("decimal(20,0)")
    weakest = (cuts.join(firsts.hint("merge"), ["lang", "left"]).join(seconds.hint("merge"), ["lang", "right"])
               .withColumn("wide", wide).withColumn("score", F.expr("wide div (l + r)"))
               .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")))
    # What lies inside a longer phrase lies inside one of a single word more, which is at least as frequent.
    longer = (cuts.where("words > 2 AND (k = 1 OR k = words - 1)")
              .groupBy("lang", F.expr("IF(k = 1, right, left)").alias("phrase")).agg(F.max("a").alias("around")))
    best = (weakest.select("lang", "phrase", "cut.*").join(longer.hint("merge"), ["lang", "phrase"], "left")
            .where(f"around IS NULL OR 100 * CAST(around AS decimal(20,0)) < {COVERED} * CAST(a AS decimal(20,0))"))
    # A language may have most of all phrases, so they are ranked in parts first.
    best = best.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for within in ("lang, part", "lang"):
        place = F.expr(f"row_number() OVER (PARTITION BY {within} ORDER BY score DESC, a DESC, phrase)")
        best = best.withColumn("rank", place).where(F.col("rank") <= per_language)
    words = counts.where("words = 0").select("lang", "n")
    return (best.join(words, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
