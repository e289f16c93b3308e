"""Shards: even, complete, and with equal texts together."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from starloom.llm import sharding


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows],
                                 "doc_id long, text string, size int, part string, row int").repartition(5)


def test_every_row_has_a_place_and_shards_are_even(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "é" * int(n)) for i, n in enumerate(rng.integers(0, 400, 2000))]
    rows += [(None, None), (7, None), (7, ""), (7, "")] + [(i, "copy " * 30) for i in range(300)]
    got = sharding.balanced_shards(_docs(spark, rows), 4).collect()
    sizes = Counter((i, len((t or "").encode()) + 1) for i, t in rows)
    assert Counter((r.doc_id, r["size"]) for r in got) == sizes
    loads, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shards[r.text_crc32, r["size"]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values())


def test_the_largest_part_goes_first_to_the_least_loaded_shard():
    assert sharding.least_loaded(pd.Series([2, 7, 3, 5, 4]), 2) == [1, 0, 0, 1, 1]
    assert sharding.least_loaded(pd.Series([], dtype="int64"), 3) == []


def test_written_shards_hold_the_planned_rows(spark, scratch):
    docs = _docs(spark, [(i, f"text {i % 50} " * (i % 9)) for i in range(400)] + [(None, None)])
    sharding.write_shards(docs, f"{scratch}/shards", 3)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.drop("shard").exceptAll(docs).isEmpty() and back.count() == 401
    plan = {(r.doc_id, r.shard) for r in sharding.balanced_shards(docs, 3).collect()}
    assert {(r.doc_id, r.shard) for r in back.collect()} == plan


def test_empty_table(spark):
    assert sharding.balanced_shards(_docs(spark, [])).count() == 0
