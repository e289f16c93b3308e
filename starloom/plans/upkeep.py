"""Care of a stored star: repair, erasure, a copy fit for serving, and data that loads have missed.

Repair, erasure and recovery replace tables by a new version of the warehouse, all
at once. Files of the version before are deleted if this process wrote them; the
others are listed by ``sources.versions.unused_folders`` for their owner to delete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import out_of_bounds
from ..operators.members import key_to_canonical
from ..sources import control
from ..sources.lake import FILE_COLS, holds_whole_records, recovered_postings
from ..sources.staging import staging, written
from ..sources.tables import table_path
from ..sources.versions import Change, remove_replaced
from . import warehouse
from .model import DIM_APPLICANT, DIMENSIONS, FACTS, STAR_TABLES
from .star import (APPLICATION_GRAIN, POST_GRAIN, SERVING_INT_COLUMNS, collapse_application_facts,
                   collapse_post_facts, serving_widths)

GRAINS = {"fact_job_post": POST_GRAIN, "fact_job_applicant": APPLICATION_GRAIN}


# --- members stored under several keys ------------------------------------------

def dropped_keys(star: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, dropped_key, kept_key)`` for members stored under several keys: the smallest stays."""
    parts = [key_to_canonical(star[d.name], d.key, d.natural_key, "kept_key")
             .where(F.col(d.key) != F.col("kept_key"))
             .select(F.lit(d.name).alias("table_name"), F.col(d.key).alias("dropped_key"), "kept_key")
             for d in DIMENSIONS]
    return reduce(DataFrame.unionByName, parts).distinct()


def repair_star(spark: SparkSession, root: str) -> DataFrame:
    """Leave one row per member, calendar day and fact grain in the star at ``root``.

    Facts take the kept key wherever they carry a dropped one; post facts that
    become equal keep the largest active days. Returns one row per dropped key:
    ``table_name, dropped_key, kept_key, facts_moved``, the last being the fact
    rows that carried it.
    """
    with Change(spark, root) as change:
        star = {name: warehouse.stored_in(change, name) for name in STAR_TABLES}
        dropped = written(dropped_keys(star), "dropped-keys")
        carried = []
        for d in DIMENSIONS:
            keys = dropped.where(F.col("table_name") == d.name)
            warehouse.replace_dimension(change, d, star[d.name].join(keys, F.col(d.key) == F.col("dropped_key"), "left_anti"))
            carried += [star[f.name].select(F.lit(d.name).alias("table_name"), F.col(d.key).alias("dropped_key"))
                        for f in FACTS if d.name in f.dimensions]
        change.replace("dim_time", star["dim_time"].dropDuplicates(["id_dim_time"]))
        moved = (reduce(DataFrame.unionByName, carried).join(dropped, ["table_name", "dropped_key"], "left_semi")
                 .groupBy("table_name", "dropped_key").agg(F.count("*").alias("facts_moved")))
        report = written(dropped.join(moved, ["table_name", "dropped_key"], "left").select(
            "table_name", "dropped_key", "kept_key", F.coalesce("facts_moved", F.lit(0)).alias("facts_moved")), "repaired")

        for fact, collapse in zip(FACTS, (collapse_post_facts, collapse_application_facts), strict=True):
            rows = star[fact.name]
            for d in DIMENSIONS:
                if d.name in fact.dimensions:
                    moves = dropped.where(F.col("table_name") == d.name).select(F.col("dropped_key").alias(d.key), "kept_key")
                    rows = (rows.join(moves, d.key, "left")
                            .withColumn(d.key, F.coalesce("kept_key", d.key)).drop("kept_key"))
            change.replace(fact.name, collapse(rows).drop("copies"))
    remove_replaced(spark, root)
    return report


# --- retention --------------------------------------------------------------------

def erase_applicants(applicants: DataFrame, applications: DataFrame, cut_off: str) -> DataFrame:
    """The applicant dimension without personal data of those who last applied before ``cut_off``.

    The cut-off is a date key. Erased rows keep their key, so that every count of
    applications and applicants stays the same. A column ``last_application``
    tells the date key that decided, NULL without a dated application.
    """
    last = applications.groupBy("id_dim_applicant").agg(F.max("id_dim_time").alias("last_application"))
    keep = F.coalesce(F.col("last_application") >= cut_off, F.lit(False))
    rows = applicants.join(last, "id_dim_applicant", "left")
    blank = {"full_name": F.lit("")}
    return rows.select("id_dim_applicant",
                       *[F.when(keep, F.col(c)).otherwise(blank.get(c, F.lit(None))).alias(c)
                         for c in applicants.columns if c != "id_dim_applicant"], "last_application")


def erase_stored_applicants(spark: SparkSession, root: str, cut_off: str) -> DataFrame:
    """Replace the applicant dimension at ``root`` by ``erase_applicants``; returns it with ``last_application``.

    The member index, which holds hashes of the erased values, is replaced too.
    """
    with Change(spark, root) as change:
        rows = written(erase_applicants(*(warehouse.stored_in(change, name) for name in ("dim_applicant", "fact_job_applicant")),
                                        cut_off), "erased-applicants")
        warehouse.replace_dimension(change, DIM_APPLICANT, rows.drop("last_application"))
    remove_replaced(spark, root)
    return rows


# --- a copy for the serving database --------------------------------------------------

def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def build_serving_star(spark: SparkSession, star: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the rows that break no constraint of the serving schema to ``target``.

    Refused rows go to ``target``/refused, with the first constraint each one
    breaks in ``broken``: ``not_null``, ``bounds``, ``foreign_key`` or ``unique``.
    Of rows repeating a primary key or a grain, one is kept. Values are never
    altered. Returns ``table_name, stored_rows, kept_rows, refused_rows``.
    """
    known: dict[str, DataFrame] = {}
    counts = []
    for name in STAR_TABLES:  # dimensions come before the facts that refer to them
        table = star[name]
        limits = out_of_bounds(table, serving_widths(table), SERVING_INT_COLUMNS)
        broken = (F.when(_any([F.col(c).isNull() for c in table.columns]), "not_null")
                  .when(_any(list(limits.values())), "bounds"))
        rows = table.withColumn("broken", broken)
        if name in GRAINS:
            for key, keys in known.items():
                if key in table.columns:
                    rows = (rows.join(keys, key, "left")
                            .withColumn("broken", F.coalesce("broken", F.when(F.col("known").isNull(), "foreign_key")))
                            .drop("known"))
        rows = written(rows.withColumn("row", F.monotonically_increasing_id()), f"serving-{name}")
        unique = GRAINS.get(name, table.columns[:1])
        first = (rows.where("broken IS NULL").groupBy(*unique).agg(F.min("row").alias("row"))
                 .select("row", F.lit(True).alias("first")))
        judged = written(rows.join(first, "row", "left")
                         .withColumn("broken", F.coalesce("broken", F.when(F.col("first").isNull(), "unique"))),
                         f"judged-{name}")
        kept = judged.where("broken IS NULL").select(*table.columns)
        kept.write.parquet(table_path(target, name))
        judged.where("broken IS NOT NULL").select(*table.columns, "broken") \
            .write.parquet(table_path(table_path(target, "refused"), name))
        if name not in GRAINS:
            known[table.columns[0]] = kept.select(table.columns[0], F.lit(True).alias("known"))
        counts.append(judged.agg(F.count("*").alias("stored_rows"), F.count_if(F.col("broken").isNull()).alias("kept_rows"),
                                 F.count("broken").alias("refused_rows")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


# --- files behind the mark, and quarantined postings ------------------------------------

def missed_files(postings: DataFrame, posts: DataFrame, mark_micros: int) -> DataFrame:
    """Files at or before the mark with postings that no stored post fact carries.

    Returns ``source_file, file_modification_time, ids, missing``: the file's
    distinct job ids, and how many of them are not stored.
    """
    ids = (postings.where((F.col("file_modification_time") <= control.micros_literal(mark_micros))
                          & F.col("id").isNotNull())
           .select(*FILE_COLS, F.col("id").alias("job_id")).distinct())
    stored = posts.select("job_id").distinct().withColumn("stored", F.lit(True))
    return (ids.join(stored, "job_id", "left").groupBy(*FILE_COLS)
            .agg(F.count("*").alias("ids"), F.count_if(F.col("stored").isNull()).alias("missing"))
            .where("missing > 0"))


def load_missed_files(spark: SparkSession, postings: DataFrame, root: str, process: str) -> DataFrame:
    """Load all postings of ``missed_files`` as one batch; the process's mark stays as it was.

    A second run finds no file and adds nothing.
    """
    with Change(spark, root) as change:
        mark = control.mark_micros(warehouse.stored_in(change, "control_log"), process)
        found = written(missed_files(postings, warehouse.stored_in(change, "fact_job_post"), mark), "missed-files")
        if not found.isEmpty():
            with staging(spark) as folder:
                batch = written(postings.join(found, list(FILE_COLS), "left_semi"), "missed-postings", folder)
                warehouse.load_postings(change, batch)
    return found


def replay_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load the quarantined postings that only have values of the wrong type, these being NULL.

    The recovered lines leave the quarantine in the same version that brings their
    facts, so nothing is recovered twice. Returns one row per recovered posting:
    ``source_file, id, applicants, nulled``, the last two counting list items and
    NULL made values.
    """
    with Change(spark, root) as change:
        stored = warehouse.stored_in(change, "quarantine")
        found = written(recovered_postings(stored), "recovered-postings")
        if not found.isEmpty():
            warehouse.load_postings(change, found)
            change.replace("quarantine", stored.where(~holds_whole_records(F.col("invalid_data"))))
    remove_replaced(spark, root)
    return found.select("source_file", "id", F.coalesce(F.array_size("applicants"), F.lit(0)).cast("long").alias("applicants"),
                        "nulled")
