"""Dimension and fact loads, generic over the specs in ``plans.model``.

A load is split into a pure part, which computes the rows to append from a
batch and the stored tables, and the writes in ``plans.warehouse``. Stored members
are looked up in a member index, a narrow table of value hashes and keys, so that
a load reads no dimension's attributes.

Dimensions are insert-only. A batch member equal (NULL-safely, arrays as
multisets) to a stored member is not added again, so rerunning a load adds
nothing. Facts are collapsed to their declared grain and compared with the
stored facts through their members' values, so a member stored twice under
different keys, or a rerun, never duplicates a fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import hash_key, surrogate_key
from ..operators.members import canonical_arrays, new_members, symmetric_difference
from ..sources.staging import written
from . import sql as Q
from .model import DIMENSIONS_BY_NAME, DimensionSpec, FactSpec


def dimension_new_rows(spec: DimensionSpec, batch: DataFrame, stored: DataFrame,
                       key_mode: str = "hash") -> DataFrame:
    """Members of the batch that the stored dimension lacks, each under a new key."""
    fresh = new_members(spec.members(batch), stored, spec.natural_key)
    key = surrogate_key([F.col(c) for c in spec.natural_key], key_mode)
    return fresh.select(key.alias(spec.key), *[c for c in spec.columns if c != spec.key])


def dimension_after(spec: DimensionSpec, stored: DataFrame, added: DataFrame) -> DataFrame:
    """The dimension as it stands after appending ``added``."""
    cols = list(spec.columns)
    return stored.select(*cols).unionByName(added.select(*cols))


def company_members_symmetric_difference(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Company members found in exactly one of the batch and the stored dimension.

    This is a literal set operation kept for comparison; loads use
    ``dimension_new_rows``, which never re-adds a stored member.
    """
    spec = DIMENSIONS_BY_NAME["dim_company"]
    return symmetric_difference(spec.members(batch), stored.select(*spec.natural_key))


def lookup_misses(spec: DimensionSpec, batch: DataFrame, stored: DataFrame) -> DataFrame:
    """How many batch rows (or elements) have a member the stored dimension lacks.

    Rows are counted per member first, so the anti join sees each member once.
    """
    nk = spec.natural_key
    counted = spec.members(batch).groupBy(*nk).agg(F.count("*").alias("n"))
    missing = new_members(counted, stored, nk)
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("unmatched"))


def _member_column(spec: DimensionSpec) -> str:
    return f"{spec.name}_member"


def fact_grains(spec: FactSpec, batch: DataFrame) -> DataFrame:
    """The grain and measures of each of a batch's rows; ``missing_facts`` merges repeated grains.

    The grain is the job id, the date key and one hash per dimension that stands
    for the member's values, so that joins and shuffles carry short columns only.
    """
    members = [F.unhex(hash_key(*d.natural_key)).alias(_member_column(d)) for d in _dimensions(spec)]
    return spec.rows(batch).select("job_id", "id_dim_time", *members, *spec.measures)


def _dimensions(spec: FactSpec) -> list[DimensionSpec]:
    return [DIMENSIONS_BY_NAME[name] for name in spec.dimensions]


def member_index(spec: DimensionSpec, stored: DataFrame) -> DataFrame:
    """``(member, key)``: a hash of every stored member's values, and the key it is stored under."""
    return (canonical_arrays(stored.select(spec.key, *spec.natural_key), spec.natural_key)
            .select(hash_key(*spec.natural_key).alias("member"), F.col(spec.key).alias("key")))


def unindexed_members(spec: DimensionSpec, batch: DataFrame, index: DataFrame, key_mode: str = "hash") -> DataFrame:
    """``dimension_new_rows``, with the stored members known by their ``member_index`` alone."""
    members = spec.derived(spec.members(batch).select(*spec.natural_key).distinct())
    fresh = members.join(index.select(F.unhex("member").alias("_known")),
                         F.unhex(hash_key(*spec.natural_key)) == F.col("_known"), "left_anti")
    key = surrogate_key([F.col(c) for c in spec.natural_key], key_mode)
    return fresh.select(key.alias(spec.key), *[c for c in spec.columns if c != spec.key])


#: Job ids or members sent whole to every task, at most (about 100 MB as a hash table); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _sent_whole(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def facts_of_jobs(spec: FactSpec, grains: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """The stored facts of a batch's job ids, filtered where they are read unless the batch has very many ids."""
    jobs = _sent_whole(grains.select(F.col("job_id").alias("_job")).distinct())
    return (stored_facts.select("job_id", "id_dim_time", *[d.key for d in _dimensions(spec)])
            .join(jobs, F.col("job_id").eqNullSafe(F.col("_job")), "left_semi"))


def _own_key(member: str) -> Column:
    """The key that a member has unless it is stored under another one."""
    return F.lower(F.hex(member))


def missing_facts(spec: FactSpec, grains: DataFrame, indexes: dict[str, DataFrame],
                  stored_facts: DataFrame, key_mode: str = "hash") -> DataFrame:
    """The grains (``fact_grains``, as a written table) that are not stored yet, as fact rows.

    A grain that repeats gives one fact, with the largest of each measure.
    ``indexes`` hold the ``member_index`` of each dimension after this batch's members
    were added, so every member has a key. Stored facts of the batch's job ids are
    compared by their members' values: a member stored under several keys is one
    member, and a key that names no stored member matches nothing. Where a member is
    stored under other keys than its own hash, new facts take the smallest of these.
    """
    specs = _dimensions(spec)
    members = {d.name: indexes[d.name].select(F.unhex("member").alias(_member_column(d)), F.col("key").alias(d.key))
               for d in specs}
    if grains.count() <= BROADCAST_ROWS:  # a small batch takes only its own members from the indexes
        for d in specs:
            wanted = F.broadcast(grains.select(_member_column(d)).distinct())
            members[d.name] = members[d.name].join(wanted, _member_column(d), "left_semi")
    known = facts_of_jobs(spec, grains, stored_facts)
    for d in specs:
        known = known.join(members[d.name], d.key).drop(d.key)
    # Repeated grains are merged and stored ones dropped in the same step, so that the batch is shuffled once for both.
    both = grains.withColumn("stored", F.lit(False)).unionByName(
        known.withColumn("stored", F.lit(True)), allowMissingColumns=True)
    grain = ["job_id", "id_dim_time", *map(_member_column, specs)]
    if "dim_applicant" in spec.dimensions:
        # A posting's applications stay next to each other, so that what they share takes little room in the shuffle
        # and in the table. A posting with very many of them is still dealt out to several tasks.
        both = both.repartitionByRange("job_id", *grain[2:], "id_dim_time")
    new = (both.groupBy(*grain)
           .agg(F.max("stored").alias("stored"), *[F.max(m).alias(m) for m in spec.measures])
           .where("NOT stored").drop("stored"))
    # A hash is half as long as the key that replaces it, so the largest dimension, which may need a shuffle, comes first.
    for d in reversed(specs):
        member = _member_column(d)
        renamed = (members[d.name].where(F.col(d.key) != _own_key(member))
                   .groupBy(member).agg(F.min(d.key).alias(d.key)))
        new = (new.join(_sent_whole(renamed), member, "left")
               .withColumn(d.key, F.coalesce(d.key, _own_key(member))).drop(member))

    fact_key = surrogate_key([F.col(c) for c in ("job_id", "id_dim_time", *[d.key for d in specs])], key_mode)
    return new.select(fact_key.alias(spec.key), *[c for c in spec.schema.fieldNames() if c != spec.key])


def fact_new_rows(spec: FactSpec, batch: DataFrame, dims: dict[str, DataFrame],
                  stored_facts: DataFrame, key_mode: str = "hash", folder: str | None = None) -> DataFrame:
    """New fact rows of a batch: one per grain not already stored.

    The batch is read once: its grains are written to ``folder`` (by default the
    session's shared folder) and everything else follows from them.
    """
    grains = written(fact_grains(spec, batch), f"{spec.name}-grains", folder)
    indexes = {d.name: written(member_index(d, dims[d.name]), f"{d.name}-keys", folder) for d in _dimensions(spec)}
    return missing_facts(spec, grains, indexes, stored_facts, key_mode)


# --- reference SQL (DuckDB) ---------------------------------------------------

COMPANY_MEMBERS_SYMMETRIC_DIFFERENCE_SQL = """
WITH b AS (SELECT DISTINCT coalesce(company, 'Unknown') AS company, coalesce(sector, 'Unknown') AS sector,
                           coalesce(city, 'Unknown') AS city FROM postings),
s AS (SELECT DISTINCT company, sector, city FROM wh_dim_company)
(SELECT * FROM b EXCEPT SELECT * FROM s) UNION ALL (SELECT * FROM s EXCEPT SELECT * FROM b)"""

STAR_LOOKUP_MISSES_SQL = """
SELECT 'company' AS dimension, count(*) AS unmatched FROM postings p WHERE NOT EXISTS (
  SELECT 1 FROM wh_dim_company d WHERE d.company IS NOT DISTINCT FROM coalesce(p.company, 'Unknown')
    AND d.sector IS NOT DISTINCT FROM coalesce(p.sector, 'Unknown')
    AND d.city IS NOT DISTINCT FROM coalesce(p.city, 'Unknown'))
UNION ALL
SELECT 'job_info', count(*) FROM postings p WHERE NOT EXISTS (
  SELECT 1 FROM wh_dim_job_info d WHERE d.job_title IS NOT DISTINCT FROM coalesce(p.title, 'Unknown')
    AND list_sort(d.benefits, 'ASC', 'NULLS LAST') IS NOT DISTINCT FROM list_sort(p.benefits, 'ASC', 'NULLS LAST'))
UNION ALL
SELECT 'job_post_status', count(*) FROM postings p WHERE NOT EXISTS (
  SELECT 1 FROM wh_dim_job_post_status d WHERE d.post_status IS NOT DISTINCT FROM p.adverts.status)
UNION ALL
SELECT 'applicant', count(*) FROM (""" + Q.APPLICANT_MEMBERS + """) e WHERE NOT EXISTS (
  SELECT 1 FROM wh_dim_applicant d WHERE d.first_name IS NOT DISTINCT FROM e.first_name
    AND d.last_name IS NOT DISTINCT FROM e.last_name AND d.age IS NOT DISTINCT FROM e.age
    AND list_sort(d.skills, 'ASC', 'NULLS LAST') IS NOT DISTINCT FROM e.skills)"""
