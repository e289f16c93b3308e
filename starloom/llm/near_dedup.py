"""Near-duplicate documents by one-permutation MinHash.

One hash per shingle fills all bins of a signature: the hash's upper bits name
the bin, and the smallest hash of a bin is kept. Empty bins copy a filled bin
that a hash of (bin, attempt) picks, which keeps signatures of small sets
comparable (optimal densification). Runs of bins form bands; documents sharing
a band are candidates.

Documents with equal shingle sets are one class and take part once. In a band's
bucket, members are compared with a few hubs instead of with each other, so the
pairs grow with the members. The hubs are the same documents in every band: the
member seen most often with others (the original of a group of edited copies),
the first and last by id, and the first by a hash. Every candidate pair is then
confirmed on the complete shingle sets, and linked classes form components.

Pages on one template meet in a bucket without being near-duplicates, so two
near-copies there may both be no hub. Where a bucket is left with several
components, its members are therefore also compared by their rarest shingles: a
pair as similar as asked must share one of them, and a template's are not rare.
Where phrases from a small set tell the pages apart, many pairs still share one.
Each set is therefore folded into a few bits per shingle, from which a pair's
least possible difference is known, and only pairs that pass are read in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import link_components
from .shared import id_side, written
from .shingles import WordHasher, mix, shingle_sets

BANDS, ROWS = 24, 5
_BINS = BANDS * ROWS
_U = np.uint64
_SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bins per shingle set; a set without shingles gets zeros."""
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), _BINS), _U)
    if not sizes.sum():
        return out
    row = np.repeat(np.arange(len(sets)), sizes)
    value = np.concatenate(sets)
    bin_ = ((value >> _U(32)) * _U(_BINS)) >> _U(32)
    cell = row * _BINS + bin_.astype(np.int64)
    first = np.r_[True, cell[1:] != cell[:-1]]  # sets are sorted: the first of a bin is its minimum
    filled = np.zeros(out.size, bool)
    filled[cell[first]] = True
    flat = out.reshape(-1)
    flat[cell[first]] = value[first]
    empty = np.flatnonzero(~filled & np.repeat(sizes > 0, _BINS))
    attempt = 0
    while len(empty):
        attempt += 1
        pick = mix((empty % _BINS + attempt * _BINS).astype(_U)) % _U(_BINS)
        source = empty // _BINS * _BINS + pick.astype(np.int64)
        found = filled[source]
        flat[empty[found]] = flat[source[found]]
        empty = empty[~found]
    return out


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One key per band; keys of different bands do not meet."""
    weights = mix(np.arange(1, _BINS + 1).astype(_U)).reshape(BANDS, ROWS) | _U(1)
    return mix((mix(bins).reshape(-1, BANDS, ROWS) * weights).sum(2, dtype=_U))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            sets = list(shingle_sets(batch.column(1), hasher))
            keys = band_keys(signatures(sets)).view(np.int64)
            sums = np.array([[s.sum(dtype=_U), mix(s).sum(dtype=_U)] for s in sets], _U).view(np.int64)
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(keys.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(sums[:, 0]), pa.array(sums[:, 1]), bands],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _similar(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                _, hub_at, hub_of = np.unique(batch.column(1).to_numpy(zero_copy_only=False),
                                              return_index=True, return_inverse=True)
                hubs = list(shingle_sets(batch.column(3).take(pa.array(hub_at)), hasher))
                keep = []
                for mine, hub in zip(shingle_sets(batch.column(2), hasher), hub_of, strict=True):
                    both = len(np.intersect1d(mine, hubs[hub], assume_unique=True))
                    keep.append(100 * both >= percent * (len(mine) + len(hubs[hub]) - both))
                yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return confirm


def bucket_members(classes: DataFrame) -> DataFrame:
    """``band, doc_id, n_shingles, members`` for every class in a bucket with others."""
    entries = classes.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    return written(entries.join(shared, "band"), "bucket-members")


def bucket_hubs(members: DataFrame) -> DataFrame:
    """``band, hubs``: the different members that all others of a bucket are compared with."""
    seen = members.groupBy("doc_id").agg(F.sum("members").alias("seen"))
    one = F.struct("doc_id", "n_shingles")
    hubs = (members.join(seen, "doc_id").groupBy("band")
            .agg(F.max(F.struct("seen", -F.col("doc_id"), one.alias("hub")))["hub"].alias("central"),
                 F.min(one).alias("first"), F.max(one).alias("last"),
                 F.min(F.struct(F.xxhash64("doc_id"), one.alias("hub")))["hub"].alias("other"))
            .select("band", F.array_distinct(F.array("central", "first", "last", "other")).alias("hubs")))
    return written(hubs, "bucket-hubs")


def hub_pairs(members: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(src, dst)`` of classes to compare: each bucket's members with its hubs."""
    small = F.least("n_shingles", "hub.n_shingles")
    large = F.greatest("n_shingles", "hub.n_shingles")
    return (members.join(hubs.select("band", F.explode("hubs").alias("hub")), "band")
            .where((F.col("doc_id") != F.col("hub.doc_id")) & (small * 100 >= large * percent))
            .select(F.greatest("doc_id", "hub.doc_id").alias("src"),
                    F.least("doc_id", "hub.doc_id").alias("dst"))
            .distinct())


def unsettled(members: DataFrame, hubs: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id, component`` of classes in buckets where two components may hold an uncompared pair."""
    named = (members.where("members > 3").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("band", "doc_id", "members", F.coalesce("component", "doc_id").alias("component")))
    open_ = (named.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.max("members").alias("members"))
             .where("low <> high").join(hubs, "band").where("members > size(hubs) + 1").select("band"))
    return written(named.join(open_, "band", "left_semi").select("doc_id", "component").distinct(), "unsettled")


def folded(shingles: np.ndarray) -> bytes:
    """Bit i tells if an odd number of the hashes end in i; two bits or more a shingle, up to 2^16 bits."""
    size = 1 << min(16, max(6, (2 * len(shingles)).bit_length()))
    ends = (shingles & _U(size - 1)).astype(np.int64)
    return np.packbits(np.bincount(ends, minlength=size) & 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Shingles that only one of two folded sets holds, at least: each of them turns one bit."""
    small, large = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(large) > len(small):
        large = large[:len(large) // 2] ^ large[len(large) // 2:]
    return int(np.bitwise_count(small ^ large).sum())


def _can_be_similar(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst, total, a, b = (batch.column(i) for i in range(5))
            close = [(100 + percent) * least_difference(x.as_py(), y.as_py()) <= (100 - percent) * n.as_py()
                     for n, x, y in zip(total, a, b, strict=True)]
            yield pa.RecordBatch.from_arrays([src, dst], ["src", "dst"]).filter(pa.array(close, pa.bool_()))
    return keep


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            sets = list(shingle_sets(batch.column(1), hasher))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([int(s.sum(dtype=_U).view(np.int64)) for s in sets], pa.int64()),
                 pa.array(list(map(folded, sets)), pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                ["doc_id", "component", "n", "set_a", "folded", "shingles"])


def rare_pairs(texts: DataFrame, percent: int) -> DataFrame:
    """All pairs ``(src, dst)`` of different components that can be similar enough.

    ``texts`` has ``doc_id, text, component``. Each set is ordered by how many
    sets hold a shingle. Sets of a and b shingles that overlap by ``percent``
    have at least ``least`` in common, so the first common one is among the
    first ``a - least + 1`` and ``b - least + 1``. For the smaller set of a pair
    that start is shortest, which keeps common shingles out. The component with
    most entries of a shingle is not paired with itself. Pairs whose folded sets
    differ too much are left out.
    """
    one = ["doc_id", "component", "n", "set_a"]
    sets = written(texts.select("doc_id", "text", "component").mapInArrow(
        _whole_sets, "doc_id long, component long, n long, set_a long, folded binary, shingles array<long>"), "whole-sets")
    each = sets.select(*one, F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    starts = (each.join(held, "shingle").groupBy(*one)
              .agg(F.array_sort(F.collect_set(F.struct("holders", "shingle"))).alias("common"))
              .withColumn("alone", F.expr("n - size(common)"))
              .withColumn("start", F.expr(f"n - (n * {percent} + 99) div 100 + 1 - alone"))
              .where("start > 0")
              .select("doc_id", "component", "n", "alone",
                      F.posexplode(F.expr("slice(common, 1, int(start))")).alias("i", "c"))
              .select("doc_id", "component", "n", F.expr("alone + i + 1").alias("place"), "c.shingle"))
    starts = written(starts, "rare-shingles")
    home = (starts.groupBy("shingle", "component").agg(F.count("*").alias("entries"))
            .groupBy("shingle").agg(F.max(F.struct("entries", "component"))["component"].alias("home"),
                                    F.count("*").alias("components")).where("components > 1"))
    entries = written(starts.join(home.select("shingle", "home"), "shingle")
                      .withColumn("away", F.expr("component <> home")), "rare-entries")
    smaller = entries.where(f"place <= n - (2 * n * {percent} + {99 + percent}) div {100 + percent} + 1")

    def meet(a: DataFrame, b: DataFrame) -> DataFrame:
        least = f"(((a.n + b.n) * {percent} + {99 + percent}) div {100 + percent})"
        return (a.alias("a").join(b.alias("b"), F.expr(
            "a.shingle = b.shingle AND a.component <> b.component AND a.n <= b.n "
            f"AND a.place <= a.n - {least} + 1 AND b.place <= b.n - {least} + 1"))
            .select(F.greatest("a.doc_id", "b.doc_id").alias("src"), F.least("a.doc_id", "b.doc_id").alias("dst")))

    pairs = meet(smaller.where("away"), entries).unionByName(
        meet(smaller.where("NOT away"), entries.where("away"))).distinct()
    a, b = (sets.select(F.col("doc_id").alias(end), F.col("n").alias(f"{end}_n"), F.col("folded").alias(f"{end}_bits"))
            for end in ("src", "dst"))
    return (pairs.join(a, "src").join(b, "dst")
            .select("src", "dst", F.expr("src_n + dst_n"), "src_bits", "dst_bits")
            .mapInArrow(_can_be_similar(percent), "src long, dst long").distinct())


def confirmed(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose complete shingle sets overlap by ``percent`` of their union."""
    wanted = id_side(pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")))
    full = written(texts.join(wanted, "doc_id", "left_semi"), "candidate-texts")
    return (pairs.join(full.select(F.col("doc_id").alias("src"), F.col("text").alias("src_text")), "src")
            .join(full.select(F.col("doc_id").alias("dst"), F.col("text").alias("dst_text")), "dst")
            .select("src", "dst", "src_text", "dst_text")
            .mapInArrow(_similar(percent), "src long, dst long"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Per document, its shingle count and the component of near-duplicates it is in.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked if their distinct five-word shingles overlap by at
    least ``percent`` of their union. Returns one row per input row:
    ``doc_id, n_shingles, component_id, kept``, where the component is named by
    its smallest doc_id and only that document is kept. NULL and empty texts
    have no shingles and stand alone. Rows without a doc_id stand alone too,
    with a NULL component, and are kept. Repeated rows are all returned.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    sketches = written(texts.mapInArrow(_sketch, _SIGNATURES), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = written(sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
                      .groupBy(*same_set)
                      .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "classes")
    members = bucket_members(classes)
    hubs = bucket_hubs(members)
    pairs = written(hub_pairs(members, hubs, percent), "candidates")
    groups = written(link_components(confirmed(texts, pairs, percent)), "components")

    rest = unsettled(members, hubs, groups)
    if not rest.isEmpty():
        crowded = texts.join(id_side(rest.select("doc_id")), "doc_id", "left_semi").join(rest, "doc_id")
        more = written(rare_pairs(crowded, percent), "rare-candidates")
        links = groups.select(F.col("node").alias("src"), F.col("component").alias("dst"))
        groups = written(link_components(links.unionByName(confirmed(texts, more, percent))), "components")

    named = written(classes.select(*same_set, "doc_id")
                    .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .select(*same_set, F.coalesce("component", "doc_id").alias("component")), "class-names")
    return (sketches.select("doc_id", *same_set).join(named, same_set, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The documents with one of each group of near-duplicates left, whole rows as they came.

    Rows repeating both doc_id and text are one document: one of them stays.
    """
    found = written(near_duplicates(docs, percent), "near-duplicates")
    rest = docs.join(id_side(found.where("NOT kept").select("doc_id")), "doc_id", "left_anti")
    repeated = (found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
                .select("doc_id"))
    if repeated.isEmpty():
        return rest.select(docs.columns)
    once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return (rest.join(repeated, "doc_id", "left_anti").select(docs.columns)
            .unionByName(once.select(docs.columns)))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all documents of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
