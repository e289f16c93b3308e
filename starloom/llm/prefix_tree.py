"""The tree of conversation openings: what conversations share before they part.

Identical conversations are collapsed first: one stands for all, with their number
as its weight. Conversations that another one merely continues are no leaves of the
tree and are told apart by an anti-join. Then the openings of every length of the
remaining, distinct conversations are grouped with their weights.

An opening is known by its length and 128 bits over its turns and their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import written

#: An opening of ``depth`` turns.
OPENING = ["depth", "a", "b"]
#: Ids listed together: no list is longer, however many conversations are identical.
IDS_PER_LIST = 1 << 16


def _openings(turns: DataFrame) -> DataFrame:
    """One row per turn: the opening that ends there, the one before it, and the words of the turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit("[^ \\t-\\r]+")).cast("long")
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), words.alias("words"),
        *(F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "x"), (2, "y"))))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "turn", "role", "words", "depth", "x", "y",
        F.xxhash64("depth", "x").alias("px"), F.xxhash64("depth", "y").alias("py"))
    return (placed.withColumn("a", F.bit_xor("px").over(so_far)).withColumn("b", F.bit_xor("py").over(so_far))
            .select("conv_id", *OPENING, F.col("a").bitwiseXOR(F.col("px")).alias("up_a"),
                    F.col("b").bitwiseXOR(F.col("py")).alias("up_b"), "words"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per opening over its id lists, which arrive in order."""
    schema = pa.schema([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    key, digest = None, None
    for batch in batches:
        done = []
        for *row, ids in zip(*(batch[c].to_pylist() for c in (*OPENING, "ids")), strict=True):
            if row == key:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    done.append([*key, digest.hexdigest()])
                key, digest = row, hashlib.sha256(ids.encode())
        if done:
            yield pa.record_batch(list(zip(*done, strict=True)), schema)
    if digest:
        yield pa.record_batch([[value] for value in (*key, digest.hexdigest())], schema)


def _ends(conversations: DataFrame) -> DataFrame:
    """Per opening, the SHA-256 of the ascending, comma-joined ids of conversations that end with it."""
    lists = (conversations.groupBy(*OPENING, F.floor(F.col("conv_id") / IDS_PER_LIST).alias("part"))
             .agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids")))
    return (lists.repartition(*OPENING).sortWithinPartitions(*OPENING, "part").drop("part")
            .mapInArrow(_digests, "depth int, a long, b long, ends_sha256 string"))


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one (depth 0) included.

    ``turns`` has ``conv_id, turn, role, text``; ``ids`` may list conversations without
    turns. An opening's members are the conversations that start with it.

    ==================  =========================================================
    ``conv_id, depth``  its smallest member and its number of turns: a key
    ``parent_conv_id``  the ``conv_id`` of the opening one turn shorter
    ``n_convs``         members
    ``n_children``      openings one turn longer
    ``n_leaves``        openings without children below it, itself included
    ``saved_tokens``    words that need no second reading if every opening from
                        here on is read once for all its members
    ``ends_sha256``     digest of the ids of the members that end here
    ==================  =========================================================

    Turns without an id are left out; a NULL role or text reads as empty. Turns are
    ordered with NULL first, equal ones by role and then by a hash, so repeated rows
    are repeated turns. Without any conversation there are no rows.
    """
    openings = written(_openings(turns), "openings")
    last = openings.groupBy("conv_id").agg(F.max(F.struct(*OPENING)).alias("end"))
    if ids is not None:
        known = ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        last = last.join(known, "conv_id", "full")
    conversations = written(last.select("conv_id", *(F.coalesce(f"end.{c}", F.lit(0).cast(t)).alias(c) for c, t in
                                                     zip(OPENING, ("int", "long", "long"), strict=True))), "conversations")
    collapsed = written(conversations.groupBy(*OPENING).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id")),
                        "sequences")
    whole = collapsed.select("conv_id", "weight", F.col("depth").alias("turns"))
    nothing = {"depth": "int", "a": "long", "b": "long", "up_a": "long", "up_b": "long", "words": "long"}
    paths = openings.join(whole, "conv_id").unionByName(
        whole.select("*", *(F.lit(0).cast(kind).alias(name) for name, kind in nothing.items())))
    continued = paths.where("depth < turns").select(*OPENING).distinct()
    leaves = collapsed.join(continued, OPENING, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = written(paths.groupBy(*OPENING).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.max("up_a").alias("up_a"),
        F.max("up_b").alias("up_b"), F.max("words").alias("words"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "nodes")
    # Every opening is counted on the path of its smallest member, whose openings from some depth on are its own.
    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("own"))
    through = (paths.select("conv_id", *OPENING).join(own.join(leaves, "conv_id", "full"), "conv_id")
               .groupBy(*OPENING).agg(F.sum(F.coalesce("own", F.lit(0))).alias("below"), F.count("leaf").alias("n_leaves")))
    above = F.expr("sum(saved) OVER (PARTITION BY conv_id ORDER BY depth) - saved")
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"),
                                                 F.col("up_b").alias("b")).agg(F.count("*").alias("n_children")))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.withColumn("above", above).join(through, OPENING).join(children, OPENING, "left")
            .join(_ends(conversations), OPENING, "left").join(parents, ["depth", "up_a", "up_b"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("below") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
