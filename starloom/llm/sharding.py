"""Even shards of texts, with equal texts in the same shard.

Longest processing time first: groups of equal texts, largest first, each go to the
shard with the least bytes so far. Groups too small to matter alone are bundled by a
hash before, so that the plan has a bounded number of parts for any number of texts.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import written

SHARDS = 8
#: Bundles of small groups for each shard. A group is small below the bundles' average size.
BUNDLES = 4_096


def least_loaded(sizes: pd.Series, shards: int) -> list[int]:
    """A shard for every part: the largest part first, always to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    out = pd.Series(0, sizes.index)
    for part in sizes.sort_values(ascending=False, kind="stable").index:
        load, shard = loads[0]
        out[part] = shard
        heapq.heapreplace(loads, (load + int(sizes[part]), shard))
    return out.tolist()


def _sized(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    # Different texts of one hash are merely kept together.
    return docs.withColumn("size", F.octet_length(text).cast("long") + 1).withColumn("same", F.xxhash64(text))


def _with_part(sized: DataFrame, large: DataFrame, parts: int) -> DataFrame:
    return (sized.join(F.broadcast(large), "same", "left")
            .withColumn("part", F.coalesce("large", F.pmod(F.xxhash64("same"), F.lit(parts)))))


def shard_plan(docs: DataFrame, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Large groups, and the shard of every part: two tables of at most ``shards * BUNDLES`` and twice as many rows."""
    parts = shards * BUNDLES
    groups = written(docs.groupBy("same").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    # Fewer than ``parts`` groups can each be larger than a share of 1 / parts.
    large = groups.where(F.col("size") * parts > F.lit(total)).select("same", F.col("same").alias("large"))
    sizes = _with_part(groups, large, parts).groupBy("part").agg(F.sum("size").alias("size")).orderBy("part").toPandas()
    plan = pd.DataFrame({"part": sizes["part"].astype("int64"), "shard": least_loaded(sizes["size"], shards)})
    return large, docs.sparkSession.createDataFrame(plan, "part long, shard int")


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``docs`` (``doc_id, text``).

    ``size`` is the text's UTF-8 bytes and one more; NULL counts as an empty text. Rows of
    equal texts share a shard. ``slot`` numbers a shard's rows from 0 without gaps. Shards
    differ by little more than a bundle, unless one group alone is larger than a shard's share.
    """
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    sized = written(_sized(docs).select("doc_id", "size", crc.alias("text_crc32"), "same",
                                        F.monotonically_increasing_id().alias("row")), "sizes")
    large, plan = shard_plan(sized, shards)
    # The upper bits of a row's number tell the task that wrote it: a bounded piece of the table.
    placed = (_with_part(sized, large, shards * BUNDLES).join(F.broadcast(plan), "part")
              .select("doc_id", "size", "text_crc32", "shard", "row", F.shiftright("row", 33).alias("piece")))
    ahead = (placed.groupBy("shard", "piece").count()
             .withColumn("ahead", F.expr("sum(count) OVER (PARTITION BY shard ORDER BY piece) - count")).drop("count"))
    return (placed.withColumn("place", F.expr("row_number() OVER (PARTITION BY shard, piece ORDER BY row) - 1"))
            .join(ahead, ["shard", "piece"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("ahead")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write whole rows to one folder per shard (``shard=0`` and so on) of a new table at ``path``."""
    sized = _sized(docs.select("text"))
    large, plan = shard_plan(sized.select("same", "size"), shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    part = F.coalesce("_large", F.pmod(F.xxhash64(F.xxhash64(text)), F.lit(shards * BUNDLES)))
    (docs.join(F.broadcast(large.toDF("_same", "_large")), F.xxhash64(text) == F.col("_same"), "left")
     .join(F.broadcast(plan.toDF("_part", "shard")), part == F.col("_part"))
     .drop("_same", "_large", "_part").write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every text of the ``documents`` table, by size, with no shard planned beyond those in use."""
    rows = balanced_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                       F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
