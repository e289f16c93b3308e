"""Benchmark passages inside documents, found with SimHash over item-sized windows.

Everything runs as DataFrame expressions. Five-word shingles of the documents
are first met with a few shingles of every benchmark item, as many as a match
cannot do without. Every window as long as the item that holds such a shingle is
examined, wherever the shingle lies in the item, so words put in or left out around it
hide nothing. Windows and items get 64-bit SimHash fingerprints of their words. A multi-index over 16 blocks of four bits finds
every item of the window's length within 15 bits: 15 differing bits leave one
block alone. The shingles of window and item, weighted by their counts, then
decide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import id_side, written

WIDTH = 5
BLOCKS, BLOCK_BITS = 16, 4
RADIUS = BLOCKS - 1
#: Anchor shingles sent to all executors at a time (about 50 MB); more go in further blocks.
ANCHORS_AT_ONCE = 500_000


def words(text: Column) -> Column:
    """The lower-cased words of a text, split at ASCII white space."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), "")


def shingles(of: Column) -> Column:
    """Hashes of all runs of five words, in order; none for fewer words."""
    def at(i: Column) -> Column:
        return F.xxhash64(*(F.get(of, i + k) for k in range(WIDTH)))
    return (F.when(F.size(of) >= WIDTH, F.transform(F.sequence(F.lit(0), F.size(of) - WIDTH), at))
            .otherwise(F.array().cast("array<bigint>")))


def fingerprint(of: Column) -> Column:
    """64-bit SimHash: each bit is the majority among the words' hashes.

    Sixteen sums count four bits each, 16 binary digits apart, for up to 65,535 words.
    """
    lanes = F.lit(0x0001_0001_0001_0001)
    none = F.array(*(F.lit(0).cast("long") for _ in range(16)))
    hashes = F.transform(of, lambda w: F.xxhash64(w))
    sums = F.aggregate(hashes, none, lambda total, h: F.array(*(
        total[k] + F.shiftrightunsigned(h, k).bitwiseAND(lanes) for k in range(16))))

    def bit(total: Column, b: int) -> Column:
        ones = F.shiftrightunsigned(total[b % 16], b // 16 * 16).bitwiseAND(F.lit(0xFFFF))
        return F.when(ones * 2 > F.size(of), F.lit((1 << b) - (1 << 64 if b == 63 else 0))).otherwise(F.lit(0).cast("long"))

    def voted(total: Column) -> Column:
        bits = bit(total, 0)
        for b in range(1, 64):
            bits = bits.bitwiseOR(bit(total, b))
        return bits
    return F.transform(F.array(sums), voted)[0]


def blocks(bits: Column) -> Column:
    """(block number, its bits) for each block of a fingerprint."""
    return F.array(*(F.struct(F.lit(k).alias("block"),
                              F.shiftrightunsigned(bits, k * BLOCK_BITS)
                              .bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("value"))
                     for k in range(BLOCKS)))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists, weights being counts."""
    def count(of: Column, x: Column) -> Column:
        return F.size(F.filter(of, lambda y: y == x))
    both = F.aggregate(F.array_distinct(a), F.lit(0),
                       lambda n, x: n + F.least(count(a, x), count(b, x)))
    return both / (F.size(a) + F.size(b) - both)


def windows(docs: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """Windows ``(doc_id, start, length, words)`` where an item of that length may be.

    At the threshold t, two lists of m shingles share at least 2tm / (1 + t);
    of any more than the rest of an item's shingles, a match has one.
    """
    spare = 1 - 2 * threshold / (1 + threshold)
    needed = F.floor(F.size("item_shingles") * spare + 1e-9).cast("int") + 1
    anchors = written(items.select(F.size("item_words").alias("length"),
                                   F.explode(F.slice(F.array_sort("item_shingles"), F.lit(1), needed)).alias("shingle"))
                      .distinct(), "anchors")
    rounds = max(1, math.ceil(anchors.count() / ANCHORS_AT_ONCE))
    placed = (docs.select("doc_id", F.xxhash64("text").alias("same"), words(F.col("text")).alias("all"))
              .select("doc_id", "same", F.posexplode(shingles(F.col("all"))).alias("at", "shingle")))
    found = None
    for k in range(rounds):
        part = anchors.where(F.pmod("shingle", F.lit(rounds)) == k)
        met = placed.join(F.broadcast(part), "shingle").select("doc_id", "same", "length", "at")
        found = met if found is None else found.unionByName(met)
    # A meeting adds the starts whose window holds its shingle, but for those that the meeting before it has added.
    before = F.expr("lag(at, 1, -1) OVER (PARTITION BY doc_id, same, length ORDER BY at)")
    starts = written(found.distinct().withColumn("first", F.greatest(F.col("at") - F.col("length") + WIDTH, before + 1)),
                     "starts")
    texts = (docs.join(id_side(starts.select("doc_id")), "doc_id", "left_semi").distinct()
             .select("doc_id", F.xxhash64("text").alias("same"), words(F.col("text")).alias("all")))
    last = F.least(F.col("at"), F.greatest(F.size("all") - F.col("length"), F.lit(0)))
    return (texts.join(starts, ["doc_id", "same"]).where(F.col("first") <= last)
            .select("doc_id", "length", "all", F.explode(F.sequence("first", last)).alias("start"))
            .select("doc_id", "start", "length", F.slice("all", F.col("start") + 1, F.col("length")).alias("words")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns one row per pair with the best
    window: ``doc_id, item_id, similarity, first_word, n_words``; the first such
    window on ties. NULL and empty texts match nothing, and neither do items
    of fewer than five words. Rows without an id are left out; repeated rows
    count once.
    """
    items = written(benchmark.where("item_id IS NOT NULL")
                    .select("item_id", words(F.col("text")).alias("item_words")).distinct()
                    .where(F.size("item_words") >= WIDTH)
                    .withColumn("item_shingles", shingles(F.col("item_words")))
                    .withColumn("item_bits", fingerprint(F.col("item_words"))), "items")
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    seen = written(windows(texts, items, threshold)
                   .withColumn("bits", fingerprint(F.col("words"))), "windows")
    indexed = items.select(F.size("item_words").alias("length"), "item_id", "item_bits",
                           F.explode(blocks(F.col("item_bits"))).alias("key"))
    near = (seen.select("doc_id", "start", "length", "words", "bits",
                        F.explode(blocks(F.col("bits"))).alias("key"))
            .join(indexed, ["length", "key"])
            .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
            .select("doc_id", "start", "length", "words", "item_id").distinct())
    return (near.join(items.select("item_id", "item_shingles", F.size("item_words").alias("length")),
                      ["item_id", "length"])
            .withColumn("similarity", similarity(F.col("item_shingles"), shingles(F.col("words"))))
            .where(F.col("similarity") >= threshold)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"), "length")).alias("best"))
            .select("doc_id", "item_id", F.col("best.similarity").alias("similarity"),
                    (-F.col("best.start")).alias("first_word"), F.col("best.length").alias("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, whole rows as they came."""
    leaked = id_side(benchmark_matches(docs, benchmark, threshold).select("doc_id"))
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in any document of the ``documents`` table."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/benchmark.parquet"))
