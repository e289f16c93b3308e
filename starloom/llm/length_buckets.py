"""Padding-saving batches: optimal length buckets, then batches of a token budget.

Texts of a batch are padded to its bucket's length. Dynamic programming over the
histogram of all lengths picks the bucket lengths that need the least padding.
Within a bucket, texts are numbered across tasks and every run of as many as
fit the token budget is a batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import written

BUCKETS = 16
#: Tokens of a batch, padding included.
BATCH_TOKENS = 65_536
#: Rows numbered by one task at a time, about.
ROWS_PER_SHARD = 50_000
#: Lengths up to this one are told apart; longer ones in steps of under 1 %.
EXACT_LENGTHS = 256


def token_count(text: Column) -> Column:
    """Tokens of a text, counted as runs without white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("\\S+")), F.lit(0)).cast("long")


def _step(length: Column) -> Column:
    """A length rounded up to a value with at most eight binary digits before its zeros."""
    unit = F.pow(F.lit(2.0), F.greatest(F.lit(0), F.floor(F.log2(F.greatest(length - 1, F.lit(1)))) - 7))
    return (F.ceil(length / unit) * unit).cast("long")


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths with the least total padding, from a histogram of sorted lengths."""
    n = len(lengths)
    total = np.r_[0, np.cumsum(counts)].astype(float)
    # cost[i, j]: texts i..j padded to length j, beyond what any choice needs
    cost = lengths[None, :] * (total[None, 1:] - total[:n, None])
    cost[np.tril_indices(n, -1)] = np.inf
    best, cuts = cost[0], []
    for _ in range(min(buckets, n) - 1):
        through = best[:-1, None] + cost[1:]
        cut = through.argmin(0)
        better = through[cut, np.arange(n)] < best
        cuts.append(np.where(better, cut, -1))
        best = np.minimum(best, through[cut, np.arange(n)])
    bounds, j = [n - 1], n - 1
    for cut in reversed(cuts):
        if cut[j] >= 0:
            j = int(cut[j])
            bounds.append(j)
    return [int(lengths[j]) for j in reversed(bounds)]


def pack(docs: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
         tokens: Column | None = None) -> DataFrame:
    """Assign every row to a batch: ``doc_id, n_tokens, bucket_tokens, batch, place``.

    ``docs`` has ``doc_id`` and ``text``; ``tokens`` counts a text's tokens, by
    default as words. ``bucket_tokens`` is the length that the text is padded to,
    ``batch`` numbers the batches of a bucket from 0 and ``place`` the texts of a
    batch. A text longer than the budget is a batch of its own; nothing is cut.
    Texts without tokens, NULL ones too, have a bucket of length 0 and fill
    batches as if of length 1. Repeated rows are all packed.
    """
    count = token_count(F.col("text")) if tokens is None else tokens
    sized = written(docs.select("doc_id", count.alias("n_tokens"))
                    .withColumn("step", F.when(F.col("n_tokens") <= EXACT_LENGTHS, F.col("n_tokens"))
                                .otherwise(_step(F.col("n_tokens"))))
                    .withColumn("row", F.monotonically_increasing_id()), "lengths")
    # At most 256 lengths and 128 for each doubling: small however many texts there are.
    histogram = sized.groupBy("step").count().orderBy("step").toPandas()
    if histogram.empty:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, n_tokens long, bucket_tokens long, batch long, place long")
    some = histogram[histogram["step"] > 0]
    bounds = [0] * int((histogram["step"] == 0).any())
    if len(some):
        bounds += best_bounds(some["step"].to_numpy(), some["count"].to_numpy(), buckets)
    shards = max(1, -(-int(histogram["count"].sum()) // ROWS_PER_SHARD))
    bucket = F.array_min(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("step"))).cast("long")
    placed = sized.select("doc_id", "n_tokens", bucket.alias("bucket_tokens"),
                          "row",
                          F.pmod(F.xxhash64("row"), F.lit(shards * 8)).alias("shard"))
    before = (placed.groupBy("bucket_tokens", "shard").count()
              .withColumn("ahead", F.expr("sum(count) OVER (PARTITION BY bucket_tokens ORDER BY shard) - count"))
              .drop("count"))
    place = F.expr("row_number() OVER (PARTITION BY bucket_tokens, shard ORDER BY row)") - 1
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("bucket_tokens", F.lit(1))))
    return (placed.withColumn("place", place).join(before, ["bucket_tokens", "shard"])
            .withColumn("number", F.col("place") + F.col("ahead"))
            .select("doc_id", "n_tokens", "bucket_tokens",
                    F.floor(F.col("number") / per_batch).alias("batch"),
                    (F.col("number") % per_batch).alias("place")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of all texts of the ``documents`` table."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
